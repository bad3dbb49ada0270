SELECT
    tipo_acidente,
    count(*) AS accidents,
    count(*) FILTER (percentual_fatalidades >= 100) AS no_survivors,
    quantile_cont(percentual_fatalidades, 0.25) AS p25,
    quantile_cont(percentual_fatalidades, 0.5) AS p50,
    quantile_cont(percentual_fatalidades, 0.75) AS p75,
    quantile_cont(percentual_fatalidades, 0.9) AS p90
FROM silver
WHERE percentual_fatalidades > 0
GROUP BY tipo_acidente
