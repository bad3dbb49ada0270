WITH standard AS (
    SELECT [
        'id', 'data_inversa', 'horario', 'uf', 'br', 'km', 'tipo_acidente',
        'classificacao_acidente', 'pessoas', 'mortos', 'feridos_leves', 'feridos_graves',
        'ilesos', 'ignorados', 'feridos', 'veiculos', 'latitude', 'longitude', 'municipio',
        'causa_acidente', 'condicao_tempo', 'relato'
    ] AS names
),
shapes AS (
    SELECT
        file_id,
        names,
        count(*) - 1 AS data_rows,
        count(*) FILTER (len(fields) < len(names)) AS short_rows,
        count(*) FILTER (len(fields) > len(names)) AS long_rows
    FROM landing_rows
    GROUP BY file_id, names
),
originals AS (
    SELECT file_id, min(file_id) OVER (PARTITION BY list(line_text ORDER BY line_no)) AS original
    FROM landing_lines SEMI JOIN landing_files USING (file_id)
    GROUP BY file_id
)
SELECT
    file_id,
    CASE
        WHEN names IS NULL THEN 'empty'
        WHEN NOT list_has_all(names, (FROM standard)) THEN 'lacking'
        WHEN len(names) > 22 THEN 'extra'
        WHEN names <> (FROM standard) THEN 'reordered'
        ELSE 'standard'
    END AS header_status,
    coalesce(data_rows, 0) AS data_rows,
    coalesce(short_rows, 0) AS short_rows,
    coalesce(long_rows, 0) AS long_rows,
    coalesce(data_rows, 0) = declared_rows AS count_matches,
    nullif(original, file_id) AS copy_of
FROM landing_files LEFT JOIN shapes USING (file_id) LEFT JOIN originals USING (file_id)
