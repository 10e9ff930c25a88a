-- Item requests paired with the four rows the demonstration lookup returns.
WITH r AS (
  SELECT line_id, CAST(line AS INTEGER) AS item_id FROM socket_lines
  WHERE channel = 'items' AND regexp_full_match(line, '-?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
)
SELECT line_id, item_id, item_name
FROM r, (VALUES ('banana'), ('cat'), ('apple'), ('dog')) AS names(item_name)
