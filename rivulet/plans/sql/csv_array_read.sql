-- tags_csv lines: a ';'-joined list cell (empty = empty list) and an integer cell (empty = null).
WITH c AS ({{tags_cells}})
SELECT path, line_no,
       CASE WHEN t[1] = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(t[1], ';') END AS c1,
       TRY_CAST(nullif(t[2], '') AS INTEGER) AS c2
FROM c
WHERE well_formed AND len(t) = 2
  AND (t[2] = '' OR (regexp_full_match(t[2], '-?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL))
