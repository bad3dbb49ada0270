WITH dated AS (
    SELECT id, uf, data_inversa, floor(id / 32) AS block FROM silver WHERE id IS NOT NULL
),
blocks AS (
    SELECT block, quantile_disc(first_date, 0.5) AS typical_date
    FROM (SELECT block, min(data_inversa) AS first_date FROM dated GROUP BY block, id)
    GROUP BY block
)
SELECT
    id, uf, data_inversa, typical_date,
    try_strptime(strftime(data_inversa, '%d/%m/%Y'), '%m/%d/%Y')::DATE AS suggested_date
FROM dated JOIN blocks USING (block)
WHERE abs(data_inversa - typical_date) > 20 AND abs(suggested_date - typical_date) <= 7
