SELECT id, data_inversa AS date_text, read_date AS data_inversa FROM extract_readings
