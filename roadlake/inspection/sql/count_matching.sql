SELECT
    count(*) AS bronze_rows,
    count(*) FILTER (tipo_acidente IS NULL) AS bronze_null_type,
    count(*) FILTER (classificacao_acidente = 'NA') AS bronze_na_label,
    count(*) FILTER (complete) AS complete_rows,
    count(*) FILTER (complete AND tipo_acidente IS NULL) AS complete_null_type,
    count(*) FILTER (complete AND classificacao_acidente = 'NA') AS complete_na_label,
    count(*) FILTER (complete AND typed.classificacao_acidente = 'NA') AS remaining_na_label
FROM extract_readings
