SELECT
    uf,
    date_trunc('month', data_inversa)::DATE AS month_start,
    count(*) FILTER (NOT is_after) AS accidents_before,
    count(*) FILTER (is_after) AS accidents_after,
    coalesce(sum(mortos) FILTER (NOT is_after), 0)::BIGINT AS deaths_before,
    coalesce(sum(mortos) FILTER (is_after), 0)::BIGINT AS deaths_after,
    accidents_before <> accidents_after OR deaths_before <> deaths_after AS restated
FROM (
    SELECT uf, data_inversa, mortos, false AS is_after FROM silver
    UNION ALL
    SELECT uf, data_inversa, mortos, true FROM merged_silver
)
GROUP BY uf, month_start
