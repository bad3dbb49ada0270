WITH known AS (
    SELECT DISTINCT ON (typed.id) *
    FROM feed_readings
    WHERE typed.id IS NOT NULL AND received_at <= TIMESTAMP '2024-07-01 00:00:00'
    ORDER BY update_id DESC
)
SELECT *, NULL::BIGINT AS update_id FROM silver ANTI JOIN known ON silver.id = known.typed.id
UNION ALL
SELECT typed.*, update_id FROM known WHERE change_kind <> 'delete' AND complete
