-- Occurrences of each word token over all prose lines.
WITH t AS ({{prose_tokens}})
SELECT word, count(*) AS count FROM t GROUP BY word
