-- Counts of the default lookup keys that the count state holds.
WITH d AS ({{decoded_positions}})
SELECT weight AS key, count(*) AS count FROM d
WHERE reason IS NULL AND weight IN (5, 0, 1, 7, 2147483647, -2147483648)
GROUP BY weight
