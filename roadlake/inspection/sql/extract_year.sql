SELECT id, data_inversa, ano FROM bronze
