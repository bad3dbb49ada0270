WITH versions AS (
    SELECT DISTINCT
        update_id, typed.id AS id, timezone('UTC', received_at) AS received_at, change_kind,
        [
            data_inversa, horario, uf, br, km, tipo_acidente, classificacao_acidente, pessoas,
            mortos, feridos_leves, feridos_graves, ilesos, ignorados, feridos, veiculos,
            latitude, longitude, municipio, causa_acidente, condicao_tempo, relato
        ] AS fields
    FROM feed_readings
    WHERE typed.id IS NOT NULL
),
ordered AS (
    SELECT
        *,
        (row_number() OVER history)::INTEGER AS version_no,
        lead(update_id) OVER history AS next_update_id,
        coalesce(lag(fields) OVER history, fields) AS earlier
    FROM versions
    WINDOW history AS (PARTITION BY id ORDER BY update_id)
)
SELECT
    update_id, id, version_no, received_at, change_kind, next_update_id,
    next_update_id IS NULL AND change_kind <> 'delete' AS is_current,
    nullif(array_to_string(list_filter(
        [
            'data_inversa', 'horario', 'uf', 'br', 'km', 'tipo_acidente',
            'classificacao_acidente', 'pessoas', 'mortos', 'feridos_leves', 'feridos_graves',
            'ilesos', 'ignorados', 'feridos', 'veiculos', 'latitude', 'longitude', 'municipio',
            'causa_acidente', 'condicao_tempo', 'relato'
        ],
        lambda name, i: fields[i] IS DISTINCT FROM earlier[i]
    ), ','), '') AS changed_columns
FROM ordered
