SELECT
    ano,
    uf,
    (rank() OVER (PARTITION BY ano, uf ORDER BY mortos DESC, feridos DESC NULLS LAST))::INTEGER
        AS place,
    * EXCLUDE (ano, uf)
FROM (
    SELECT DISTINCT ano, uf, id, data_inversa, br, mortos, feridos, percentual_fatalidades
    FROM silver
    WHERE mortos > 0
)
QUALIFY place <= 5
