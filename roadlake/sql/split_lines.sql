-- The fields of every line that is not blank, beside the names in its file's header.
SELECT
    file_id,
    fields,
    row_number() OVER in_file = 1 AS is_header,
    first_value([lower(x) FOR x IN fields]) OVER in_file AS names
FROM (
    SELECT
        file_id,
        line_no,
        [
            if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
        ] AS fields
    FROM $source
    WHERE NOT regexp_full_match(line_text, ' *')
)
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
