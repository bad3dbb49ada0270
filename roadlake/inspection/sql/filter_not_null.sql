SELECT * FROM bronze WHERE tipo_acidente IS NOT NULL
