-- A hundredth of a degree of latitude is more than a kilometre.
WITH candidates AS (
    SELECT
        r.uf, r.latitude, r.longitude, c.br AS suggested_br,
        2 * 6371 * asin(sqrt(least(
            pow(sin(radians(c.latitude - r.latitude) / 2), 2)
                + cos(radians(r.latitude)) * cos(radians(c.latitude))
                * pow(sin(radians(c.longitude - r.longitude) / 2), 2),
            1
        ))) AS distance_km
    FROM located r JOIN located c ON c.uf = r.uf AND abs(c.latitude - r.latitude) < 0.01
    WHERE r.br IS NULL AND c.br IS NOT NULL
),
nearest_candidates AS (
    SELECT *
    FROM candidates
    WHERE distance_km <= 1
    QUALIFY row_number() OVER (
        PARTITION BY uf, latitude, longitude ORDER BY distance_km, suggested_br
    ) = 1
)
SELECT id, uf, latitude, longitude, suggested_br, distance_km
FROM located LEFT JOIN nearest_candidates USING (uf, latitude, longitude)
WHERE br IS NULL
