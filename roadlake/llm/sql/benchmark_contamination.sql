WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT id AS item_id, words[start:start + 9] AS run
    FROM split, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)
    WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id, start, list(word) OVER (
        PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (
        SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM split
        WHERE NOT is_item
    )
), hits AS (
    SELECT id, item_id, unnest(range(start, start + size)) AS place
    FROM (
        SELECT *, ahead[1:size] AS run
        FROM stretches, (SELECT DISTINCT len(run) AS size FROM windows)
    )
    JOIN windows USING (run)
)
SELECT
    id AS doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item)
LEFT JOIN hits USING (id)
GROUP BY id, n_words
