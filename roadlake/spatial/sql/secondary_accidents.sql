WITH reports AS (
    SELECT DISTINCT id, uf, br, post, data_horario
    FROM on_roads
    WHERE id IS NOT NULL AND data_horario IS NOT NULL
)
SELECT
    r.*,
    count(DISTINCT f.id) AS earlier_accidents,
    first(f.id ORDER BY f.data_horario DESC, f.id) AS primary_id,
    min(date_diff('second', f.data_horario, r.data_horario)) AS gap_seconds
FROM reports r
JOIN (SELECT *, unnest([post - 1, post, post + 1]) AS seen_at FROM reports) f
    ON f.uf = r.uf AND f.br = r.br AND f.seen_at = r.post AND f.id <> r.id
    AND date_diff('second', f.data_horario, r.data_horario) BETWEEN 1 AND 3600
GROUP BY ALL
