SELECT
    id, uf, br, data_horario,
    max(data_horario) FILTER (mortos > 0) OVER (
        road RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS last_fatal_at,
    date_diff('second', last_fatal_at, data_horario) AS seconds_since_fatal,
    count(*) OVER (
        road RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS accidents_30d
FROM silver
WHERE br IS NOT NULL AND data_horario IS NOT NULL
WINDOW road AS (PARTITION BY uf, br ORDER BY data_horario)
