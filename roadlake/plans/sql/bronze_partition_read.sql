SELECT * FROM bronze WHERE ano = 2023 AND uf = 'MG'
