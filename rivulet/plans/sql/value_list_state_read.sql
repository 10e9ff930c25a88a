-- Per weight: the number of counted records and their record times in epoch milliseconds
-- (truncated), ascending.
WITH d AS ({{decoded_positions}})
SELECT weight AS key, CAST(count(*) AS INTEGER) AS value, list_sort(list(CAST(floor(epoch_us(ts) / 1000) AS BIGINT))) AS times
FROM d WHERE reason IS NULL GROUP BY weight
