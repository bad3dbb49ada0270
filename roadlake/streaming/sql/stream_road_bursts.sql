WITH gaps AS (
    SELECT
        uf, br, post // 10 * 10 AS section_km, id, data_horario,
        epoch(data_horario) - lag(epoch(data_horario)) OVER (
            PARTITION BY uf, br, post // 10 ORDER BY data_horario
        ) AS gap
    FROM on_roads
    WHERE id IS NOT NULL AND data_horario IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 3600) OVER (
            PARTITION BY uf, br, section_km ORDER BY data_horario
        ) AS burst_no
    FROM gaps
)
SELECT
    uf, br, section_km,
    min(data_horario) AS first_at,
    max(data_horario) AS last_at,
    count(DISTINCT id) AS accidents,
    count(*) AS reports
FROM numbered
GROUP BY uf, br, section_km, burst_no
HAVING accidents >= 2
