-- words_csv lines: a struct cell of two ';'-joined children (empty = null struct) and word_len.
WITH c AS ({{words_csv_cells}})
SELECT path, line_no,
       CASE WHEN t[1] = '' THEN NULL ELSE struct_pack(word := nullif(string_split(t[1], ';')[1], ''),
                                                      upper_word := nullif(string_split(t[1], ';')[2], '')) END AS c1,
       TRY_CAST(nullif(t[2], '') AS INTEGER) AS word_len
FROM c
WHERE line <> '' AND well_formed AND len(t) = 2
  AND (t[1] = '' OR len(string_split(t[1], ';')) = 2)
  AND (t[2] = '' OR (regexp_full_match(t[2], '-?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL))
