SELECT DISTINCT classificacao_acidente FROM silver
