SELECT id, classificacao_acidente AS source_label, typed.classificacao_acidente
FROM extract_readings
