-- Highest offset per topic partition.
SELECT topic, "partition", max("offset") AS "offset" FROM broker_records GROUP BY topic, "partition"
