-- Each account field between pipes, as identical header and body structs.
WITH c AS ({{accounts_cells}}), a AS (
  SELECT path, line_no, CAST(t[1] AS INTEGER) AS id,
         CASE WHEN t[2] = '' AND NOT quoted[2] THEN NULL ELSE t[2] END AS name
  FROM c
  WHERE well_formed AND len(t) = 2 AND regexp_full_match(t[1], '-?[0-9]+') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
)
SELECT path, line_no,
       struct_pack(id := '|' || CAST(id AS VARCHAR) || '|', name := '|' || name || '|') AS header,
       struct_pack(id := '|' || CAST(id AS VARCHAR) || '|', name := '|' || name || '|') AS body
FROM a
