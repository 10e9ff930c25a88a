SELECT path, line_no, j,
       j IS NOT NULL
       AND coalesce(json_type(j, '$.c1'), 'NULL') IN ('NULL', 'OBJECT')
       AND coalesce(json_type(j, '$.c1.word'), 'NULL') IN ('NULL', 'VARCHAR')
       AND coalesce(json_type(j, '$.c1.upper_word'), 'NULL') IN ('NULL', 'VARCHAR')
       AND (coalesce(json_type(j, '$.word_len'), 'NULL') = 'NULL'
            OR (json_type(j, '$.word_len') IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(json_extract(j, '$.word_len') AS INTEGER) IS NOT NULL)) AS good,
       CASE WHEN json_type(j, '$.c1') = 'OBJECT' THEN struct_pack(
            word := CASE WHEN json_type(j, '$.c1.word') = 'VARCHAR' THEN json_extract_string(j, '$.c1.word') END,
            upper_word := CASE WHEN json_type(j, '$.c1.upper_word') = 'VARCHAR' THEN json_extract_string(j, '$.c1.upper_word') END)
       END AS c1,
       TRY_CAST(json_extract(j, '$.word_len') AS INTEGER) AS word_len
FROM (
  SELECT path, line_no, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM file_lines
  WHERE string_split(path, '/')[-2] = 'words_json' AND line <> ''
)
