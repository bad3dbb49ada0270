WITH towns AS (
    SELECT uf, municipio, median(latitude) AS town_latitude, median(longitude) AS town_longitude
    FROM located
    GROUP BY uf, municipio
    HAVING count(*) >= 3
),
astray AS (
    SELECT
        row_number() OVER () AS row_no, typed.id, uf, municipio, latitude AS latitude_text,
        longitude AS longitude_text, town_latitude, town_longitude
    FROM extract_readings JOIN towns USING (uf, municipio)
    WHERE complete AND (
        NOT has_position OR 2 * 6371 * asin(sqrt(least(
            pow(sin(radians(typed.latitude - town_latitude) / 2), 2)
                + cos(radians(town_latitude)) * cos(radians(typed.latitude))
                * pow(sin(radians(typed.longitude - town_longitude) / 2), 2),
            1
        ))) > 100
    )
),
options AS (
    SELECT
        *,
        list_transform(
            [
                {text: if(swapped, longitude_text, latitude_text), centre: town_latitude},
                {text: if(swapped, latitude_text, longitude_text), centre: town_longitude}
            ],
            lambda c: if(
                abs(TRY_CAST(replace(c.text, ',', '.') AS DOUBLE) - c.centre) <= 1,
                TRY_CAST(replace(c.text, ',', '.') AS DOUBLE),
                if(c.centre < 0, -1, 1) * list_min([
                    [abs(size - abs(c.centre)), size]
                    FOR size IN [
                        TRY_CAST('.' || regexp_replace(c.text, '\D', '', 'g') || power AS DOUBLE)
                        FOR power IN ['e1', 'e2', 'e3']
                    ]
                ])[2]
            )
        ) AS mended
    FROM (SELECT *, unnest([false, true]) AS swapped FROM astray)
),
measured AS (
    SELECT
        *,
        2 * 6371 * asin(sqrt(least(
            pow(sin(radians(mended[1] - town_latitude) / 2), 2)
                + cos(radians(town_latitude)) * cos(radians(mended[1]))
                * pow(sin(radians(mended[2] - town_longitude) / 2), 2),
            1
        ))) AS distance_km
    FROM options
)
SELECT
    id, uf, municipio, latitude_text, longitude_text, mended[1] AS latitude, mended[2] AS longitude,
    swapped, distance_km
FROM measured
WHERE distance_km <= 100
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance_km, swapped) = 1
