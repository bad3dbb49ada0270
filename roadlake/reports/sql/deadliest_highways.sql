WITH roads AS (
    SELECT ano, uf, br, count(*) AS accidents, coalesce(sum(mortos), 0)::BIGINT AS deaths
    FROM silver
    WHERE br IS NOT NULL
    GROUP BY ano, uf, br
),
ranked AS (
    SELECT
        *,
        (row_number() OVER (PARTITION BY ano ORDER BY deaths DESC, accidents DESC, uf, br))::INTEGER
            AS place
    FROM roads
)
SELECT r.ano, r.place, r.uf, r.br, r.accidents, r.deaths, p.place AS previous_place
FROM ranked r LEFT JOIN ranked p ON p.ano = r.ano - 1 AND p.uf = r.uf AND p.br = r.br
WHERE r.place <= 10
