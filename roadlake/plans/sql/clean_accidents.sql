SELECT
    id, read_date AS data_inversa, horario, uf, br, km, tipo_acidente,
    typed.classificacao_acidente, pessoas, mortos, feridos_leves, feridos_graves, ilesos,
    ignorados, feridos, veiculos, latitude, longitude, municipio, causa_acidente,
    condicao_tempo, relato, typed.ano
FROM extract_readings
WHERE complete
