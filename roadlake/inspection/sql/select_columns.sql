SELECT id, horario, data_horario FROM silver
