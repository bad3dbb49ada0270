SELECT
    make_timestamp(epoch_us(received_at))::DATE AS received_day,
    count(*) AS upserts,
    count(*) FILTER (NOT complete) AS dropped,
    count(*) FILTER (data_inversa IS NOT NULL AND read_date IS NULL) AS bad_dates,
    count(*) FILTER (classificacao_acidente = 'NA') AS na_labels,
    dropped * 10 > upserts AS alert
FROM feed_readings
WHERE change_kind <> 'delete'
GROUP BY received_day
