SELECT
    * EXCLUDE (source_label, percentual_fatalidades)
    REPLACE (source_label AS classificacao_acidente)
FROM (SELECT typed.*, classificacao_acidente AS source_label FROM extract_readings)
