-- Latest record of each key in its topic partition, unless it has no value.
SELECT topic, "partition", key, "offset", ts, value FROM (
  SELECT DISTINCT * FROM broker_records WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1
) WHERE value IS NOT NULL
