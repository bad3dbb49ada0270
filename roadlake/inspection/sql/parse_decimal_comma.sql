SELECT id, typed.latitude, typed.longitude FROM extract_readings
