WITH versions AS (
    SELECT false AS is_after, * FROM silver
    UNION ALL
    SELECT true, * EXCLUDE (update_id) FROM merged_silver
), differing AS (
    SELECT * EXCLUDE (is_after), sum(if(is_after, 1, -1)) AS balance FROM versions GROUP BY ALL
), cells AS (
    SELECT id, is_after, unnest(json_keys(fields)) AS name,
        unnest(json_extract(fields, '$.*')) AS value,
        generate_subscripts(json_keys(fields), 1) AS column_no
    FROM (SELECT id, is_after, to_json(versions) AS fields FROM versions)
), changed AS (
    SELECT id, string_agg(name, ',' ORDER BY column_no) AS names
    FROM (
        SELECT DISTINCT id, name, column_no FROM cells
        WHERE name <> 'is_after'
        GROUP BY id, name, column_no, value
        HAVING count(DISTINCT is_after) = 1
    )
    GROUP BY id
)
SELECT
    id,
    if(bool_and(is_after), 'added', if(bool_or(is_after), 'changed', 'removed')) AS change_type,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    if(change_type = 'changed', any_value(names), NULL) AS changed_columns
FROM (
    SELECT versions.id, is_after, names
    FROM versions
    SEMI JOIN differing ON balance <> 0 AND differing.id IS NOT DISTINCT FROM versions.id
    LEFT JOIN changed ON changed.id IS NOT DISTINCT FROM versions.id
)
GROUP BY id
