SELECT
    *,
    first_value(spelling) OVER (
        PARTITION BY column_name, folded ORDER BY accidents DESC, spelling
    ) AS standard_spelling
FROM (
    SELECT
        column_name,
        spelling,
        count(*) AS accidents,
        trim(regexp_replace(lower(strip_accents(spelling)), '[\s\v]+', ' ', 'g'), ' ') AS folded
    FROM (SELECT tipo_acidente, classificacao_acidente, municipio, causa_acidente FROM silver)
        UNPIVOT (spelling FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, spelling
)
