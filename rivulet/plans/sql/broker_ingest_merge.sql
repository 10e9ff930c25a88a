-- Decoded table left by the merging ingest: the usable records, once per position.
WITH d AS ({{decoded_positions}})
SELECT topic, "partition", "offset", ts, key_station, weight, station, unit, seq
FROM d WHERE reason IS NULL
