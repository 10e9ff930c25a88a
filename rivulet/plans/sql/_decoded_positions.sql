SELECT topic, "partition", "offset", ts, value,
       CASE WHEN json_type(kobj, '$.station') = 'VARCHAR' THEN json_extract_string(kobj, '$.station') END AS key_station,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN obj IS NULL THEN 'bad_json'
            WHEN NOT (wide BETWEEN -2147483648 AND 2147483647) THEN 'weight_range' END AS reason,
       CASE WHEN wide BETWEEN -2147483648 AND 2147483647 THEN CAST(wide AS INTEGER) END AS weight,
       CASE WHEN json_type(obj, '$.station') = 'VARCHAR' THEN json_extract_string(obj, '$.station') END AS station,
       CASE WHEN json_type(obj, '$.unit') = 'VARCHAR' THEN json_extract_string(obj, '$.unit') END AS unit,
       CASE WHEN json_type(obj, '$.seq') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$.seq') AS BIGINT) END AS seq
FROM (
  SELECT *,
    CASE json_type(obj, '$.weight')
      WHEN 'BIGINT' THEN CAST(json_extract(obj, '$.weight') AS HUGEINT)
      WHEN 'UBIGINT' THEN CAST(json_extract(obj, '$.weight') AS HUGEINT)
      WHEN 'DOUBLE' THEN CASE WHEN abs(CAST(json_extract(obj, '$.weight') AS DOUBLE)) < 9e18
                              THEN CAST(trunc(CAST(json_extract(obj, '$.weight') AS DOUBLE)) AS HUGEINT)
                              ELSE CAST(9223372036854775807 AS HUGEINT) END
      WHEN 'BOOLEAN' THEN CASE WHEN CAST(json_extract(obj, '$.weight') AS BOOLEAN) THEN 1 ELSE 0 END
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(obj, '$.weight'), '[+-]?[0-9]+')
                               THEN CASE WHEN length(ltrim(ltrim(json_extract_string(obj, '$.weight'), '+-'), '0')) > 18
                                         THEN CAST(9223372036854775807 AS HUGEINT)
                                         ELSE CAST(json_extract_string(obj, '$.weight') AS HUGEINT) END
                               ELSE 0 END
      ELSE 0 END AS wide
  FROM (
    SELECT *,
           CASE WHEN vtext IS NOT NULL AND json_valid(vtext) AND json_type(vtext) = 'OBJECT' THEN vtext END AS obj,
           CASE WHEN ktext IS NOT NULL AND json_valid(ktext) THEN ktext END AS kobj
    FROM (
      SELECT topic, "partition", "offset", ts, key, value,
             try(decode(value)) AS vtext, try(decode(key)) AS ktext
      FROM broker_records
      QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
    )
  )
)
