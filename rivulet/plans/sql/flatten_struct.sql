-- Decoded JSON word rows with c1 replaced by its leaf fields.
WITH w AS ({{words_json}})
SELECT path, line_no, c1.word AS word, c1.upper_word AS upper_word, word_len FROM w WHERE good
