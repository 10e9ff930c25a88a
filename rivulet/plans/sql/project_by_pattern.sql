-- Columns whose names fully match 't.*' or 'offset'.
SELECT topic, "offset", ts, ts_type FROM broker_records
