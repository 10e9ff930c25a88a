-- Each version's period of validity and the item requests received within it.
WITH r AS (
  SELECT CAST(line AS INTEGER) AS item_id, received_at FROM socket_lines
  WHERE channel = 'items' AND regexp_full_match(line, '-?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
), v AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY item_id ORDER BY valid_from) AS valid_to FROM (SELECT DISTINCT * FROM item_versions)
)
SELECT v.item_id, valid_from, valid_to, item_name, count(received_at) AS requests,
       min(received_at) AS first_request, max(received_at) AS last_request
FROM v LEFT JOIN r ON r.item_id = v.item_id AND received_at >= valid_from AND (valid_to IS NULL OR received_at < valid_to)
GROUP BY ALL
