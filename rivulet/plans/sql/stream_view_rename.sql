-- Parsed ops lines under the aliases of the renamed view's query.
WITH s AS ({{space_fields}})
SELECT line_id, CAST(f[1] AS INTEGER) AS id_out, f[2] AS op_out, f[3] AS tid_out
FROM s
WHERE line_id IN (SELECT line_id FROM socket_lines WHERE channel = 'ops')
  AND len(f) >= 3 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
