WITH towns AS (
    SELECT uf, municipio, median(latitude) AS town_latitude, median(longitude) AS town_longitude
    FROM located
    GROUP BY uf, municipio
    HAVING count(*) >= 3
)
SELECT
    id, uf, municipio, latitude, longitude, town_latitude, town_longitude,
    2 * 6371 * asin(sqrt(least(
        pow(sin(radians(latitude - town_latitude) / 2), 2)
            + cos(radians(town_latitude)) * cos(radians(latitude))
            * pow(sin(radians(longitude - town_longitude) / 2), 2),
        1
    ))) AS distance_km
FROM located JOIN towns USING (uf, municipio)
WHERE distance_km > 100
