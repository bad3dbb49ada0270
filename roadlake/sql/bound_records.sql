SELECT
    file_id,
    len([x FOR x IN fields[:len(names)] IF x <> '']) = len(names) AS fills_header,
    nullif(fields[list_position(names, 'id')], '') AS id,
    nullif(fields[list_position(names, 'data_inversa')], '') AS data_inversa,
    nullif(fields[list_position(names, 'horario')], '') AS horario,
    nullif(fields[list_position(names, 'uf')], '') AS uf,
    nullif(fields[list_position(names, 'br')], '') AS br,
    nullif(fields[list_position(names, 'km')], '') AS km,
    nullif(fields[list_position(names, 'tipo_acidente')], '') AS tipo_acidente,
    nullif(fields[list_position(names, 'classificacao_acidente')], '') AS classificacao_acidente,
    nullif(fields[list_position(names, 'pessoas')], '') AS pessoas,
    nullif(fields[list_position(names, 'mortos')], '') AS mortos,
    nullif(fields[list_position(names, 'feridos_leves')], '') AS feridos_leves,
    nullif(fields[list_position(names, 'feridos_graves')], '') AS feridos_graves,
    nullif(fields[list_position(names, 'ilesos')], '') AS ilesos,
    nullif(fields[list_position(names, 'ignorados')], '') AS ignorados,
    nullif(fields[list_position(names, 'feridos')], '') AS feridos,
    nullif(fields[list_position(names, 'veiculos')], '') AS veiculos,
    nullif(fields[list_position(names, 'latitude')], '') AS latitude,
    nullif(fields[list_position(names, 'longitude')], '') AS longitude,
    nullif(fields[list_position(names, 'municipio')], '') AS municipio,
    nullif(fields[list_position(names, 'causa_acidente')], '') AS causa_acidente,
    nullif(fields[list_position(names, 'condicao_tempo')], '') AS condicao_tempo,
    nullif(fields[list_position(names, 'relato')], '') AS relato
FROM $source
WHERE NOT is_header
