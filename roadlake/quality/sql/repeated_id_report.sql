SELECT
    typed.id,
    count(*) AS copies,
    count(DISTINCT [
        data_inversa, horario, uf, br, km, tipo_acidente, classificacao_acidente, pessoas,
        mortos, feridos_leves, feridos_graves, ilesos, ignorados, feridos, veiculos, latitude,
        longitude, municipio, causa_acidente, condicao_tempo, relato
    ]) AS versions,
    nullif(concat_ws(
        ',',
        if(count(DISTINCT [data_inversa]) > 1, 'data_inversa', NULL),
        if(count(DISTINCT [horario]) > 1, 'horario', NULL),
        if(count(DISTINCT [uf]) > 1, 'uf', NULL),
        if(count(DISTINCT [br]) > 1, 'br', NULL),
        if(count(DISTINCT [km]) > 1, 'km', NULL),
        if(count(DISTINCT [tipo_acidente]) > 1, 'tipo_acidente', NULL),
        if(count(DISTINCT [classificacao_acidente]) > 1, 'classificacao_acidente', NULL),
        if(count(DISTINCT [pessoas]) > 1, 'pessoas', NULL),
        if(count(DISTINCT [mortos]) > 1, 'mortos', NULL),
        if(count(DISTINCT [feridos_leves]) > 1, 'feridos_leves', NULL),
        if(count(DISTINCT [feridos_graves]) > 1, 'feridos_graves', NULL),
        if(count(DISTINCT [ilesos]) > 1, 'ilesos', NULL),
        if(count(DISTINCT [ignorados]) > 1, 'ignorados', NULL),
        if(count(DISTINCT [feridos]) > 1, 'feridos', NULL),
        if(count(DISTINCT [veiculos]) > 1, 'veiculos', NULL),
        if(count(DISTINCT [latitude]) > 1, 'latitude', NULL),
        if(count(DISTINCT [longitude]) > 1, 'longitude', NULL),
        if(count(DISTINCT [municipio]) > 1, 'municipio', NULL),
        if(count(DISTINCT [causa_acidente]) > 1, 'causa_acidente', NULL),
        if(count(DISTINCT [condicao_tempo]) > 1, 'condicao_tempo', NULL),
        if(count(DISTINCT [relato]) > 1, 'relato', NULL)
    ), '') AS differing_columns
FROM extract_readings
WHERE typed.id IS NOT NULL
GROUP BY typed.id
HAVING count(*) > 1
