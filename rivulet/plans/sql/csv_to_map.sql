-- people_csv records as maps from the leading declared column names to cell text.
WITH c AS ({{people_cells}})
SELECT path, line_no, map(list_slice(['firstName', 'lastName', 'age'], 1, len(t)), t) AS record
FROM c
WHERE line <> '' AND well_formed AND len(t) <= 3
