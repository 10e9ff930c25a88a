-- Ops lines with at least three space-separated fields and a 32-bit integer id.
WITH s AS ({{space_fields}})
SELECT line_id, CAST(f[1] AS INTEGER) AS id, f[2] AS op_type, f[3] AS tid
FROM s
WHERE line_id IN (SELECT line_id FROM socket_lines WHERE channel = 'ops')
  AND len(f) >= 3 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
