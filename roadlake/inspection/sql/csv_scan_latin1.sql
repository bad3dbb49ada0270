SELECT file_id AS archive_id, * EXCLUDE (file_id, fills_header) FROM archive_records
