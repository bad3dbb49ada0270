SELECT
    ['year_state', 'year', 'state', 'total'][grouping(ano, uf) + 1] AS grain,
    ano,
    uf,
    count(*) AS accidents,
    count(*) FILTER (mortos > 0) AS fatal_accidents,
    coalesce(sum(pessoas), 0)::BIGINT AS people,
    coalesce(sum(mortos), 0)::BIGINT AS deaths,
    coalesce(sum(feridos), 0)::BIGINT AS injured,
    deaths / nullif(people, 0) * 100 AS fatality_pct
FROM silver
GROUP BY CUBE (ano, uf)
