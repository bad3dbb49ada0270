SELECT DISTINCT * REPLACE (timezone('UTC', received_at) AS received_at) FROM accident_updates
