WITH RECURSIVE links AS (
    SELECT DISTINCT a.id, b.id AS other_id
    FROM located a
    JOIN (SELECT *, data_inversa + unnest([-1, 0, 1]) AS near_day FROM located) b
        ON a.uf = b.uf AND a.tipo_acidente = b.tipo_acidente AND a.data_inversa = b.near_day
    WHERE a.id <> b.id
        AND abs(date_diff('second', a.data_horario, b.data_horario)) <= 600
        AND 2 * 6371 * asin(sqrt(least(
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2),
            1
        ))) <= 0.3
),
reach AS (
    SELECT id, id AS reached FROM links
    UNION
    SELECT reach.id, other_id FROM reach JOIN links ON links.id = reached
)
SELECT id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY id
