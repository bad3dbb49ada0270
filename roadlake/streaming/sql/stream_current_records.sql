SELECT typed.*, update_id FROM deciding_messages WHERE adds_row
