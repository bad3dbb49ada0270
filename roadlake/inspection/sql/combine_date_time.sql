SELECT id, typed.data_inversa, horario, typed.data_horario FROM extract_readings
