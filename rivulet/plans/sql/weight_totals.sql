-- Counted broker records per weight.
WITH d AS ({{decoded_positions}})
SELECT weight, count(*) AS count FROM d WHERE reason IS NULL GROUP BY weight
