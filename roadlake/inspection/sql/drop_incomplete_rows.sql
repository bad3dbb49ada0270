SELECT * FROM bronze WHERE COLUMNS(*) IS NOT NULL
