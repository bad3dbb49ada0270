SELECT * FROM bronze WHERE classificacao_acidente = 'NA'
