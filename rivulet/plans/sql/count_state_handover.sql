-- Counted records per weight up to and beyond the middle offset of each topic partition.
WITH d AS ({{decoded_positions}}),
     s AS (SELECT topic, "partition", (min("offset") + max("offset")) // 2 AS stop FROM broker_records GROUP BY ALL)
SELECT weight, count(*) FILTER ("offset" <= stop) AS saved_count, count(*) FILTER ("offset" > stop) AS new_count, count(*) AS count
FROM d JOIN s USING (topic, "partition") WHERE reason IS NULL GROUP BY weight
