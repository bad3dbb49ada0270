SELECT ano, count(*) AS row_count FROM silver GROUP BY ano
