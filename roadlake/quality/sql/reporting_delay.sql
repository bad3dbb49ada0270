WITH first_reports AS (
    SELECT f.uf, (epoch_us(received_at) - epoch_us(f.typed.data_horario)) / 3600e6 AS hours
    FROM feed_readings f ANTI JOIN extract_readings e ON f.typed.id = e.typed.id
    WHERE change_kind <> 'delete'
        AND f.typed.id IS NOT NULL AND f.typed.data_horario IS NOT NULL AND f.uf IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.typed.id ORDER BY received_at, update_id) = 1
)
SELECT
    uf,
    count(*) AS accidents,
    count(*) FILTER (hours > 168) AS over_week,
    quantile_cont(hours, 0.5) AS median_hours,
    quantile_cont(hours, 0.9) AS p90_hours
FROM first_reports
GROUP BY uf
