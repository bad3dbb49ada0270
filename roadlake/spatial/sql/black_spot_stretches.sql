WITH stretches AS (
    SELECT
        s.uf, s.br, s.post AS from_km, count(*) AS accidents,
        coalesce(sum(mortos), 0)::BIGINT AS deaths
    FROM (SELECT DISTINCT uf, br, post FROM on_roads) s
    JOIN on_roads r ON r.uf = s.uf AND r.br = s.br AND r.post - s.post BETWEEN 0 AND 4
    GROUP BY s.uf, s.br, s.post
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY accidents DESC, deaths DESC, br, from_km) AS overall
    FROM stretches
)
SELECT
    uf, (row_number() OVER (PARTITION BY uf ORDER BY overall))::INTEGER AS place,
    br, from_km, accidents, deaths
FROM ranked s
WHERE NOT EXISTS (
    FROM ranked o
    WHERE o.uf = s.uf AND o.br = s.br AND abs(o.from_km - s.from_km) <= 4 AND o.overall < s.overall
)
QUALIFY place <= 10
