SELECT line_id, received_at, line,
       CASE WHEN line = '' THEN ['']
            WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(line, ' '), ' ') END AS f
FROM socket_lines
