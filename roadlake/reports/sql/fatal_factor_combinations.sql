WITH cases AS (
    SELECT *, if(hour(data_horario) BETWEEN 6 AND 17, 'day', 'night') AS daylight
    FROM silver
    WHERE mortos IS NOT NULL AND data_horario IS NOT NULL
),
combinations AS (
    SELECT
        tipo_acidente, causa_acidente, condicao_tempo, daylight,
        count(*) AS accidents, count(*) FILTER (mortos > 0) AS fatal_accidents
    FROM cases
    GROUP BY CUBE (tipo_acidente, causa_acidente, condicao_tempo, daylight)
)
SELECT
    tipo_acidente, causa_acidente, condicao_tempo, daylight,
    list_count([tipo_acidente, causa_acidente, condicao_tempo, daylight])::INTEGER AS factor_count,
    accidents,
    fatal_accidents,
    fatal_accidents / accidents AS fatal_rate,
    fatal_rate / (SELECT nullif(avg((mortos > 0)::INTEGER), 0) FROM cases) AS lift
FROM combinations
WHERE factor_count > 0 AND accidents * 200 >= (SELECT count(*) FROM cases)
