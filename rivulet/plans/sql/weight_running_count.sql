-- Running count per weight, numbering each weight's records in position order.
WITH d AS ({{decoded_positions}})
SELECT topic, "partition", "offset", weight,
       row_number() OVER (PARTITION BY weight ORDER BY topic, "partition", "offset") AS running_count
FROM d WHERE reason IS NULL
