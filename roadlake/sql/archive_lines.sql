-- In ISO-8859-1 each byte is the code point of its character.
SELECT archive_id AS file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
FROM (
    SELECT archive_id, regexp_split_to_array(array_to_string(characters, ''), '\r?\n') AS lines
    FROM (
        SELECT
            archive_id,
            [chr(('0x' || x)::INTEGER) FOR x IN regexp_extract_all(hex(file_bytes), '..')]
                AS characters
        FROM $source
    )
)
