-- Stream A orders with amount above 2 and stream B orders with amount below 2.
SELECT "user", product, amount FROM order_events WHERE stream = 'A' AND amount > 2
UNION ALL
SELECT "user", product, amount FROM order_events WHERE stream = 'B' AND amount < 2
