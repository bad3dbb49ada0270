SELECT file_id, typed.*
FROM landing_readings
WHERE complete AND fills_header AND file_id IN (
    SELECT file_id
    FROM landing_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) = 1
)
