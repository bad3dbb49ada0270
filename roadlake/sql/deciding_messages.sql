SELECT typed, update_id, complete AND change_kind <> 'delete' AS adds_row
FROM $source
WHERE typed.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY typed.id ORDER BY update_id DESC) = 1
