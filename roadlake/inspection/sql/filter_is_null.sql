SELECT * FROM bronze WHERE tipo_acidente IS NULL
