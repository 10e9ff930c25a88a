-- flat_pipe lines with five cells of types INT, DOUBLE, STRING, BOOLEAN, BIGINT; the text null is null.
WITH c AS ({{flat_pipe_cells}})
SELECT path, line_no,
       CASE WHEN t[1] <> 'null' THEN CAST(t[1] AS INTEGER) END AS a,
       CASE WHEN t[2] <> 'null' THEN CAST(t[2] AS DOUBLE) END AS b,
       CASE WHEN t[3] <> 'null' THEN t[3] END AS c,
       CASE WHEN t[4] <> 'null' THEN lower(t[4]) = 'true' END AS d,
       CASE WHEN t[5] <> 'null' THEN CAST(t[5] AS BIGINT) END AS e
FROM c
WHERE well_formed AND len(t) = 5
  AND (t[1] = 'null' OR (regexp_full_match(t[1], '-?[0-9]+') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL))
  AND (t[2] = 'null' OR (regexp_full_match(t[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND TRY_CAST(t[2] AS DOUBLE) IS NOT NULL))
  AND (t[4] = 'null' OR lower(t[4]) IN ('true', 'false'))
  AND (t[5] = 'null' OR (regexp_full_match(t[5], '-?[0-9]+') AND TRY_CAST(t[5] AS BIGINT) IS NOT NULL))
