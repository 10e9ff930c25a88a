-- Lines of the words_json folder that fit the declared schema, as typed rows.
WITH w AS ({{words_json}})
SELECT path, line_no, c1, word_len FROM w WHERE good
