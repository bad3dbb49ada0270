SELECT DISTINCT
    update_id, known.id, timezone('UTC', received_at) AS received_at, known_deaths,
    typed.mortos AS reported_deaths
FROM feed_readings
JOIN (SELECT id, max(mortos) AS known_deaths FROM silver GROUP BY id) known ON known.id = typed.id
WHERE change_kind <> 'delete' AND typed.mortos > known_deaths
