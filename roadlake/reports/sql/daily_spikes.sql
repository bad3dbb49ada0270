WITH days AS (SELECT uf, data_inversa, count(*) AS accidents FROM silver GROUP BY ALL),
baselines AS (
    SELECT d.*, sum(b.accidents) AS total, sum(b.accidents * b.accidents) AS squares
    FROM days d JOIN days b ON b.uf = d.uf AND d.data_inversa - b.data_inversa BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT
    uf, data_inversa, accidents,
    total / 28 AS baseline_mean,
    sqrt(28 * squares - total * total) / 28 AS baseline_sd
FROM baselines
WHERE accidents >= 3
    AND 28 * accidents > total
    AND (28 * accidents - total) * (28 * accidents - total) > 9 * (28 * squares - total * total)
