-- Single-space tokens of prose lines with their lengths, read back from the nested CSV table.
WITH s AS ({{space_fields}}), t AS (
  SELECT line_id, unnest(generate_series(0, len(f) - 1)) AS pos, unnest(f) AS tok
  FROM s WHERE line_id IN (SELECT line_id FROM socket_lines WHERE channel = 'prose')
)
SELECT line_id, CAST(pos AS INTEGER) AS pos, nullif(tok, '') AS word1, nullif(tok, '') AS word2,
       CAST(length(tok) AS INTEGER) AS len
FROM t
