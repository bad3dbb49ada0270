SELECT s.*, NULL::BIGINT AS update_id
FROM $source s ANTI JOIN deciding_messages m ON s.id = m.typed.id
UNION ALL
SELECT typed.*, update_id FROM deciding_messages WHERE adds_row
