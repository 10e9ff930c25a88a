-- Columns at positions 0 and 2.
SELECT topic, "offset" FROM broker_records
