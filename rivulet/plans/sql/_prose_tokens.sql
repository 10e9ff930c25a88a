SELECT line_id, unnest(generate_series(0, len(toks) - 1)) AS pos, unnest(toks) AS word
FROM (
  SELECT line_id,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(lower(line), '[^A-Za-z0-9_]+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE regexp_split_to_array(regexp_replace(lower(line), '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+')
         END AS toks
  FROM socket_lines WHERE channel = 'prose'
)
