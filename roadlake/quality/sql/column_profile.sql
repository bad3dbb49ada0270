WITH counts AS (
    SELECT column_name, nullif(value, '') AS text, count(*) AS n
    FROM accidents_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
),
standard AS (
    SELECT unnest([
        'id', 'data_inversa', 'horario', 'uf', 'br', 'km', 'tipo_acidente',
        'classificacao_acidente', 'pessoas', 'mortos', 'feridos_leves', 'feridos_graves',
        'ilesos', 'ignorados', 'feridos', 'veiculos', 'latitude', 'longitude', 'municipio',
        'causa_acidente', 'condicao_tempo', 'relato'
    ]) AS column_name
)
SELECT
    column_name,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (text = 'NA'), 0)::BIGINT AS na_rows,
    coalesce(sum(n) FILTER (regexp_full_match(text, ' +')), 0)::BIGINT AS blank_rows,
    count(text) AS distinct_count,
    max(length(text))::INTEGER AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_rows
FROM standard LEFT JOIN counts USING (column_name)
GROUP BY column_name
