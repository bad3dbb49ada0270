WITH offers AS (
    SELECT
        *,
        strftime(try_strptime(data_inversa, ['%d/%m/%Y', '%Y-%m-%d']), '%d/%m/%Y') AS new_date,
        strftime(try_strptime(horario, ['%H:%M:%S', '%H:%M']), '%H:%M:%S') AS new_time,
        nullif(regexp_extract(br, '(?i)^\s*BR[- ]?(\d+)$', 1), '') AS new_br,
        regexp_replace(regexp_replace(km, '(?i)^\s*km', ''), '\.(\d{3},)', '\1') AS plain_km,
        replace(regexp_replace(plain_km, '^\s+|\s+$', '', 'g'), ',', '.') AS dotted_km,
        if(TRY_CAST(km AS DOUBLE) ISNULL AND TRY_CAST(dotted_km AS DOUBLE) NOTNULL, dotted_km, NULL)
            AS new_km,
        [pessoas, mortos, feridos_leves, feridos_graves, ilesos, ignorados, feridos, veiculos]
            AS counts,
        [data_inversa, horario, br, km] || counts AS old_texts,
        [
            coalesce(new_date, data_inversa), coalesce(new_time, horario), coalesce(new_br, br),
            coalesce(new_km, km)
        ] || [regexp_replace(x, '^(\s*[+-]?\d+),0+\s*$', '\1') FOR x IN counts] AS texts
    FROM accidents_raw
)
SELECT
    id, texts[1] AS data_inversa, texts[2] AS horario, uf, texts[3] AS br, texts[4] AS km,
    tipo_acidente, classificacao_acidente, texts[5] AS pessoas, texts[6] AS mortos,
    texts[7] AS feridos_leves, texts[8] AS feridos_graves, texts[9] AS ilesos,
    texts[10] AS ignorados, texts[11] AS feridos, texts[12] AS veiculos, latitude, longitude,
    municipio, causa_acidente, condicao_tempo, relato,
    array_to_string(list_filter(
        [
            'data_inversa', 'horario', 'br', 'km', 'pessoas', 'mortos', 'feridos_leves',
            'feridos_graves', 'ilesos', 'ignorados', 'feridos', 'veiculos'
        ],
        lambda name, i: texts[i] <> old_texts[i]
    ), ',') AS recovered_columns
FROM offers
WHERE texts IS DISTINCT FROM old_texts
