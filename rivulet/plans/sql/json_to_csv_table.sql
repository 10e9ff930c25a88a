-- Decoded JSON word rows after a trip through nested CSV: empty children read back null.
WITH w AS ({{words_json}})
SELECT path, line_no, nullif(c1.word, '') AS word, nullif(c1.upper_word, '') AS upper_word, word_len
FROM w
WHERE good AND coalesce(strpos(c1.word, ';'), 0) = 0 AND coalesce(strpos(c1.upper_word, ';'), 0) = 0
