-- Integer lines with a * 10 and a * 100, when both fit 32 bits.
WITH i AS (
  SELECT line_id, CAST(line AS BIGINT) AS a FROM socket_lines
  WHERE channel = 'ints' AND regexp_full_match(line, '-?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
)
SELECT line_id, CAST(a AS INTEGER) AS a, CAST(a * 10 AS INTEGER) AS b, CAST(a * 100 AS INTEGER) AS c
FROM i WHERE a * 100 BETWEEN -2147483648 AND 2147483647
