WITH checks AS (
    SELECT
        id, data_inversa, uf, 'injured_total' AS check_name, feridos::BIGINT AS stated,
        feridos_leves::BIGINT + feridos_graves AS expected
    FROM silver
    UNION ALL
    SELECT
        id, data_inversa, uf, 'people_total', pessoas,
        mortos::BIGINT + feridos_leves + feridos_graves + ilesos + ignorados
    FROM silver
)
SELECT * FROM checks WHERE stated <> expected
UNION ALL
SELECT id, data_inversa, uf, 'deaths_over_people', mortos, pessoas
FROM silver
WHERE mortos > pessoas
UNION ALL
SELECT
    id, data_inversa, uf, 'negative_count',
    least(pessoas, mortos, feridos_leves, feridos_graves, ilesos, ignorados, feridos, veiculos)
        AS smallest,
    0
FROM silver
WHERE smallest < 0
