SELECT
    typed.id, typed.data_inversa, uf, typed.br, km AS km_text, TRY_CAST(marker AS FLOAT) AS km
FROM extract_readings
WHERE complete
