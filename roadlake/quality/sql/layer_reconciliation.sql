SELECT
    typed.ano,
    uf,
    count(*) AS bronze_rows,
    count(*) FILTER (complete) AS silver_rows,
    count(*) FILTER (NOT complete) AS dropped_rows,
    count(*) FILTER (complete AND classificacao_acidente = 'NA') AS repaired_rows,
    coalesce(sum(typed.mortos) FILTER (complete), 0)::BIGINT AS silver_deaths,
    coalesce(sum(typed.mortos) FILTER (NOT complete), 0)::BIGINT AS dropped_deaths
FROM extract_readings
GROUP BY ALL
