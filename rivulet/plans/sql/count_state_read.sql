-- The per-weight count state after all records: counted records per weight.
WITH d AS ({{decoded_positions}})
SELECT weight AS key, count(*) AS count FROM d WHERE reason IS NULL GROUP BY weight
