SELECT
    ano,
    tipo_acidente,
    count(*) AS accidents,
    count(*) FILTER (label IN ('Com Vítimas Fatais', 'Com Vitimas Fatais')) AS fatal,
    count(*) FILTER (label IN ('Com Vítimas Feridas', 'Com Vitimas Feridas')) AS injured,
    count(*) FILTER (label IN ('Sem Vítimas', 'Sem Vitimas')) AS unharmed,
    accidents - fatal - injured - unharmed AS unrecognised,
    avg(percentual_fatalidades) AS mean_fatality_pct
FROM (SELECT *, classificacao_acidente AS label FROM silver)
GROUP BY ano, tipo_acidente
