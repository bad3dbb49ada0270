SELECT
    id, data_inversa, horario, uf, br, km, tipo_acidente, classificacao_acidente, pessoas,
    mortos, feridos_leves, feridos_graves, ilesos, ignorados, feridos, veiculos, latitude,
    longitude, municipio, causa_acidente, condicao_tempo, relato,
    nullif(concat_ws(
        ',',
        if(id IS NULL, 'id', NULL),
        if(data_inversa IS NULL, 'data_inversa', NULL),
        if(horario IS NULL, 'horario', NULL),
        if(uf IS NULL, 'uf', NULL),
        if(br IS NULL, 'br', NULL),
        if(km IS NULL, 'km', NULL),
        if(tipo_acidente IS NULL, 'tipo_acidente', NULL),
        if(classificacao_acidente IS NULL, 'classificacao_acidente', NULL),
        if(pessoas IS NULL, 'pessoas', NULL),
        if(mortos IS NULL, 'mortos', NULL),
        if(feridos_leves IS NULL, 'feridos_leves', NULL),
        if(feridos_graves IS NULL, 'feridos_graves', NULL),
        if(ilesos IS NULL, 'ilesos', NULL),
        if(ignorados IS NULL, 'ignorados', NULL),
        if(feridos IS NULL, 'feridos', NULL),
        if(veiculos IS NULL, 'veiculos', NULL),
        if(latitude IS NULL, 'latitude', NULL),
        if(longitude IS NULL, 'longitude', NULL),
        if(municipio IS NULL, 'municipio', NULL),
        if(causa_acidente IS NULL, 'causa_acidente', NULL),
        if(condicao_tempo IS NULL, 'condicao_tempo', NULL),
        if(relato IS NULL, 'relato', NULL)
    ), '') AS missing_columns,
    data_inversa IS NOT NULL AND read_date IS NULL AS bad_date
FROM extract_readings
WHERE NOT complete
