SELECT * EXCLUDE (fills_header) FROM landing_records
