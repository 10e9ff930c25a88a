-- Decoded JSON word rows as nested CSV lines (cells with a comma or quote are quoted).
WITH w AS ({{words_json}}), cells AS (
  SELECT path, line_no,
         CASE WHEN c1 IS NULL THEN '' ELSE coalesce(c1.word, '') || ';' || coalesce(c1.upper_word, '') END AS cell1,
         coalesce(CAST(word_len AS VARCHAR), '') AS cell2
  FROM w
  WHERE good AND coalesce(strpos(c1.word, ';'), 0) = 0 AND coalesce(strpos(c1.upper_word, ';'), 0) = 0
)
SELECT path, line_no,
       CASE WHEN strpos(cell1, ',') > 0 OR strpos(cell1, '"') > 0
            THEN '"' || replace(cell1, '"', '""') || '"' ELSE cell1 END || ',' || cell2 AS line
FROM cells
