SELECT id, classificacao_acidente, pessoas, mortos, percentual_fatalidades FROM silver
