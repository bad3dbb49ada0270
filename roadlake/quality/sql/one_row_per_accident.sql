-- Rows of equal gravity are told apart by their other columns, as in the query.
SELECT DISTINCT ON (id) *, count(*) OVER (PARTITION BY id) AS source_rows
FROM silver
WHERE id IS NOT NULL
ORDER BY id, mortos DESC NULLS LAST, feridos DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
