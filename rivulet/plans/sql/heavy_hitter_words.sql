-- Words making up at least half a percent of all prose tokens, with exact counts.
WITH t AS ({{prose_tokens}}), c AS (SELECT word, count(*) AS est_count FROM t GROUP BY word)
SELECT word, est_count FROM c WHERE est_count >= 0.005 * (SELECT count(*) FROM t)
