WITH heard AS (
    SELECT uf, data_inversa AS day FROM bronze WHERE uf IS NOT NULL AND day <> DATE '1970-01-01'
), states AS (
    SELECT uf, first_day, last_day, count(*) / (last_day - first_day + 1) AS daily_mean
    FROM heard, (SELECT min(day) AS first_day, max(day) AS last_day FROM heard)
    GROUP BY uf, first_day, last_day
), gaps AS (
    SELECT uf, day + 1 AS gap_start, lead(day) OVER (PARTITION BY uf ORDER BY day) - 1 AS gap_end
    FROM (FROM heard UNION SELECT uf, unnest([first_day - 1, last_day + 1]) FROM states)
)
SELECT DISTINCT ON (uf, ano)
    uf,
    y::INTEGER AS ano,
    greatest(gap_start, make_date(y, 1, 1)) AS silent_from,
    (least(gap_end, make_date(y, 12, 31)) - silent_from + 1)::INTEGER AS silent_days,
    daily_mean * silent_days AS expected_rows,
    expected_rows >= 15 AS suspicious
FROM gaps JOIN states USING (uf), unnest(generate_series(year(gap_start), year(gap_end))) AS t(y)
WHERE gap_start <= gap_end
ORDER BY silent_days DESC, silent_from
