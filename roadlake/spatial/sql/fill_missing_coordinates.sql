WITH known_posts AS (
    SELECT uf, br, post, median(latitude) AS latitude, median(longitude) AS longitude
    FROM on_roads
    WHERE has_position
    GROUP BY uf, br, post
)
SELECT r.id, r.data_inversa, r.uf, r.br, r.post, k.post AS source_post, k.latitude, k.longitude
FROM (SELECT *, row_number() OVER () AS row_no FROM on_roads WHERE NOT has_position) r
LEFT JOIN known_posts k ON k.uf = r.uf AND k.br = r.br AND k.post BETWEEN r.post - 5 AND r.post + 5
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY abs(k.post - r.post), k.post) = 1
