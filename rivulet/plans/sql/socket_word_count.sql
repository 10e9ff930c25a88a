-- Per-token running count of its word, in line and token order.
WITH t AS ({{prose_tokens}})
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS running_count
FROM t
