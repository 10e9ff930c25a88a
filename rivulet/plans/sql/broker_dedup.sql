-- One row per distinct (topic, partition, offset); copies are identical.
SELECT DISTINCT topic, "partition", "offset", key, value, ts, ts_type FROM broker_records
