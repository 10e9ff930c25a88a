-- Unusable broker records, once per position, with the first applicable reason.
WITH d AS ({{decoded_positions}})
SELECT topic, "partition", "offset", reason, value FROM d WHERE reason IS NOT NULL
