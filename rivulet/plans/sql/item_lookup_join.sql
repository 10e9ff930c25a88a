-- Item requests joined to the dimension version in effect at their processing time.
WITH r AS (
  SELECT line_id, CAST(line AS INTEGER) AS item_id, received_at FROM socket_lines
  WHERE channel = 'items' AND regexp_full_match(line, '-?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
)
SELECT r.line_id, r.item_id, v.item_id AS dim_item_id, v.item_name, r.received_at AS proc_time
FROM r ASOF JOIN item_versions v ON r.item_id = v.item_id AND r.received_at >= v.valid_from
