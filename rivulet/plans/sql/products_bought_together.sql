-- Pairs of products ordered by the same users, with their lift.
WITH h AS (SELECT DISTINCT "user", product FROM order_events WHERE product IS NOT NULL),
     u AS (SELECT product, count(*) AS n FROM h GROUP BY product),
     p AS (SELECT a.product AS pa, b.product AS pb, count(*) AS n FROM h a JOIN h b ON a."user" = b."user" AND a.product < b.product GROUP BY ALL)
SELECT pa AS product_a, pb AS product_b, a.n AS users_a, b.n AS users_b, p.n AS users_both,
       p.n * (SELECT count(DISTINCT "user") FROM h) / (a.n * b.n) AS lift
FROM p JOIN u a ON a.product = pa JOIN u b ON b.product = pb
