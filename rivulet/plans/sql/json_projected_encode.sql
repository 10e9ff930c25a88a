-- Decoded broker records with fields 0, 2 and 5 (topic, offset, weight) as JSON.
WITH d AS ({{decoded_positions}})
SELECT topic, "partition", "offset", to_json(struct_pack(topic := topic, "offset" := "offset", weight := weight)) AS json
FROM d WHERE reason IS NULL
