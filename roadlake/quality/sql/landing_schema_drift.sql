WITH standard AS (
    SELECT [
        'id', 'data_inversa', 'horario', 'uf', 'br', 'km', 'tipo_acidente',
        'classificacao_acidente', 'pessoas', 'mortos', 'feridos_leves', 'feridos_graves',
        'ilesos', 'ignorados', 'feridos', 'veiculos', 'latitude', 'longitude', 'municipio',
        'causa_acidente', 'condicao_tempo', 'relato'
    ] AS names
),
cells AS (
    SELECT
        file_id, arrived_at, is_header, fields,
        unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM landing_rows JOIN landing_files USING (file_id)
)
SELECT
    column_name,
    list_contains((FROM standard), column_name) AS is_standard,
    count(DISTINCT file_id) AS file_count,
    timezone('UTC', min(arrived_at)) AS first_seen,
    timezone('UTC', max(arrived_at)) AS last_seen,
    count(DISTINCT place) AS position_count,
    count(*) FILTER (NOT is_header) AS data_rows,
    count(*) FILTER (NOT is_header AND fields[place] <> '') AS filled_rows
FROM cells
GROUP BY column_name
