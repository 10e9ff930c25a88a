-- Counted records per weight, and the latest of those beyond the middle offset of each topic partition.
WITH d AS ({{decoded_positions}}),
     s AS (SELECT topic, "partition", (min("offset") + max("offset")) // 2 AS stop FROM broker_records GROUP BY ALL)
SELECT weight, count(*) AS count, max(ts) FILTER ("offset" > stop) AS last_ts
FROM d JOIN s USING (topic, "partition") WHERE reason IS NULL GROUP BY weight
