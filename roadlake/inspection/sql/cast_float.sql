SELECT id, km AS km_text, typed.km FROM extract_readings
