WITH counted AS (
    SELECT uf, ano, month(data_inversa) AS month_no, count(*) AS n, sum(mortos) AS dead
    FROM silver
    GROUP BY ALL
),
months AS (
    SELECT uf, ano, unnest(range(1, 13)) AS month_no FROM (SELECT DISTINCT uf, ano FROM counted)
)
SELECT
    m.uf,
    make_date(m.ano, m.month_no, 1) AS month_start,
    coalesce(c.n, 0) AS accidents,
    coalesce(c.dead, 0)::BIGINT AS deaths,
    (sum(deaths) OVER (PARTITION BY m.uf, m.ano ORDER BY m.month_no))::BIGINT AS deaths_to_date,
    coalesce(b.n, 0) AS accidents_year_before,
    100 * (accidents - b.n) / b.n AS change_pct
FROM months m
LEFT JOIN counted c ON c.uf = m.uf AND c.ano = m.ano AND c.month_no = m.month_no
LEFT JOIN counted b ON b.uf = m.uf AND b.ano = m.ano - 1 AND b.month_no = m.month_no
