SELECT ano, uf, count(*) AS row_count FROM bronze GROUP BY ano, uf
