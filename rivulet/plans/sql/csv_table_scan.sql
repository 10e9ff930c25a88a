-- accounts_csv lines with exactly two cells and a 32-bit integer id.
WITH c AS ({{accounts_cells}})
SELECT path, line_no, CAST(t[1] AS INTEGER) AS id,
       CASE WHEN t[2] = '' AND NOT quoted[2] THEN NULL ELSE t[2] END AS name
FROM c
WHERE well_formed AND len(t) = 2 AND regexp_full_match(t[1], '-?[0-9]+') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
