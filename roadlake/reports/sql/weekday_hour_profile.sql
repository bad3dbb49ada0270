SELECT
    uf,
    isodow(data_horario)::INTEGER AS weekday_no,
    hour(data_horario)::INTEGER AS hour_no,
    count(*) AS accidents,
    count(*) FILTER (mortos > 0) AS fatal_accidents,
    coalesce(sum(mortos), 0)::BIGINT AS deaths,
    count(*) / sum(count(*)) OVER (PARTITION BY uf) AS state_share
FROM silver
WHERE data_horario IS NOT NULL
GROUP BY uf, weekday_no, hour_no
