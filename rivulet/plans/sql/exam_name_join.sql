-- Accounts with a positive id joined to the exam with that id.
WITH c AS ({{accounts_cells}}), a AS (
  SELECT path, line_no, CAST(t[1] AS INTEGER) AS id,
         CASE WHEN t[2] = '' AND NOT quoted[2] THEN NULL ELSE t[2] END AS name
  FROM c
  WHERE well_formed AND len(t) = 2 AND regexp_full_match(t[1], '-?[0-9]+') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
)
SELECT a.path, a.line_no, a.id, a.name, e.exam_name FROM a JOIN exams e ON e.exam_id = a.id WHERE a.id > 0
