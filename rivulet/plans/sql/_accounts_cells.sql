SELECT path, line_no, line, well_formed, list_transform(cells,
         lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS t,
       list_transform(cells, lambda x: regexp_full_match(x, '"(?:[^"]|"")*"')) AS quoted
FROM (
  SELECT path, line_no, line,
         list_transform(raw, lambda x: x[1:length(x) - 1]) AS cells,
         coalesce(list_sum(list_transform(raw, lambda x: length(x))), 0) = length(line) + 1 AS well_formed
  FROM (
    SELECT path, line_no, line, regexp_extract_all(line || ',', '(?:"(?:[^"]|"")*"|[^,"]*),') AS raw
    FROM file_lines WHERE string_split(path, '/')[-2] = 'accounts_csv'
  )
)
