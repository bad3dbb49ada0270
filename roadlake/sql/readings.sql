-- Each record's text with empty fields as null, whether it is complete, and its silver row `typed`.
WITH texts AS (
    SELECT * REPLACE (
        nullif(id, '') AS id,
        nullif(data_inversa, '') AS data_inversa,
        nullif(horario, '') AS horario,
        nullif(uf, '') AS uf,
        nullif(br, '') AS br,
        nullif(km, '') AS km,
        nullif(tipo_acidente, '') AS tipo_acidente,
        nullif(classificacao_acidente, '') AS classificacao_acidente,
        nullif(pessoas, '') AS pessoas,
        nullif(mortos, '') AS mortos,
        nullif(feridos_leves, '') AS feridos_leves,
        nullif(feridos_graves, '') AS feridos_graves,
        nullif(ilesos, '') AS ilesos,
        nullif(ignorados, '') AS ignorados,
        nullif(feridos, '') AS feridos,
        nullif(veiculos, '') AS veiculos,
        nullif(latitude, '') AS latitude,
        nullif(longitude, '') AS longitude,
        nullif(municipio, '') AS municipio,
        nullif(causa_acidente, '') AS causa_acidente,
        nullif(condicao_tempo, '') AS condicao_tempo,
        nullif(relato, '') AS relato
    )
    FROM $source
),
parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(data_inversa, '\d\d/\d\d/\d{4}') AND data_inversa[7:] <> '0000'
            THEN try_strptime(data_inversa, '%d/%m/%Y')::DATE
        END AS read_date,
        list_transform(
            [id, br, pessoas, mortos, feridos_leves, feridos_graves, ilesos, ignorados, feridos,
                veiculos],
            lambda x: CASE WHEN regexp_full_match(x, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)[\s\v]*')
                THEN TRY_CAST(regexp_replace(x, '(?s)^[\s\v]*([+-]?)(\d*).*', '\10\2') AS INTEGER)
            END
        ) AS integers,
        list_transform(
            [feridos_leves, feridos_graves, km, replace(km, ',', '.'), replace(latitude, ',', '.'),
                replace(longitude, ',', '.')],
            lambda x: CASE
                WHEN regexp_full_match(x, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                THEN TRY_CAST(x AS DOUBLE)
            END
        ) AS numbers
    FROM texts
)
SELECT
    * EXCLUDE (integers, numbers),
    read_date IS NOT NULL AND list_count([
        id, data_inversa, horario, uf, br, km, tipo_acidente, classificacao_acidente, pessoas,
        mortos, feridos_leves, feridos_graves, ilesos, ignorados, feridos, veiculos, latitude,
        longitude, municipio, causa_acidente, condicao_tempo, relato
    ]) = 22 AS complete,
    CASE
        WHEN integers[4] > 0 THEN 'Com Vitimas Fatais'
        WHEN numbers[1] + numbers[2] > 0 THEN 'Com Vitimas Feridas'
        ELSE 'Sem Vitimas'
    END AS rule_label,
    numbers[4] AS marker,
    coalesce(
        abs(numbers[5]) <= 90 AND abs(numbers[6]) <= 180 AND (numbers[5] <> 0 OR numbers[6] <> 0),
        false
    ) AS has_position,
    struct_pack(
        id := integers[1],
        data_inversa := read_date,
        horario := horario,
        uf := uf,
        br := integers[2],
        km := TRY_CAST(numbers[3] AS FLOAT),
        tipo_acidente := tipo_acidente,
        classificacao_acidente := if(
            classificacao_acidente = 'NA', rule_label, classificacao_acidente
        ),
        pessoas := integers[3],
        mortos := integers[4],
        feridos_leves := integers[5],
        feridos_graves := integers[6],
        ilesos := integers[7],
        ignorados := integers[8],
        feridos := integers[9],
        veiculos := integers[10],
        latitude := numbers[5],
        longitude := numbers[6],
        municipio := municipio,
        causa_acidente := causa_acidente,
        condicao_tempo := condicao_tempo,
        relato := relato,
        ano := year(read_date)::INTEGER,
        data_horario := CASE WHEN regexp_full_match(horario, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN read_date + TRY_CAST(horario AS TIME)
        END,
        percentual_fatalidades := integers[4] / nullif(integers[3], 0) * 100
    ) AS typed
FROM parsed
