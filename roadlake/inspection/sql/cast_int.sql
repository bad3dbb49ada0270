SELECT id, br, pessoas, mortos, feridos_leves, feridos_graves, ilesos, ignorados, feridos, veiculos
FROM (SELECT typed.* FROM extract_readings)
