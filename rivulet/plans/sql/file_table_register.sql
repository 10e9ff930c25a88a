-- Rows a query by name returns for each registered file table: its lines that fit the schema.
WITH c AS ({{accounts_cells}}), w AS ({{words_json}})
SELECT 'accounts' AS table_name, count(*) AS n_rows FROM c
WHERE well_formed AND len(t) = 2 AND regexp_full_match(t[1], '-?[0-9]+') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL
UNION ALL
SELECT 'words' AS table_name, count(*) AS n_rows FROM w WHERE good
