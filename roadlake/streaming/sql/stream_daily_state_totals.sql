SELECT
    uf,
    data_inversa,
    count(*) AS accidents,
    count(*) FILTER (mortos > 0) AS fatal_accidents,
    coalesce(sum(mortos), 0)::BIGINT AS deaths,
    coalesce(sum(feridos), 0)::BIGINT AS injured
FROM silver
GROUP BY uf, data_inversa
