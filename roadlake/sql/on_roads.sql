SELECT typed.*, has_position, marker, floor(marker)::INTEGER AS post
FROM $source
WHERE complete AND typed.br IS NOT NULL AND marker >= 0 AND marker < 10000
