-- Decoded JSON word rows written back as JSON with explicit nulls.
WITH w AS ({{words_json}})
SELECT path, line_no, to_json(struct_pack(c1 := c1, word_len := word_len)) AS json FROM w WHERE good
