SELECT
    cells_per_degree,
    floor(latitude * cells_per_degree)::INTEGER AS cell_y,
    floor(longitude * cells_per_degree)::INTEGER AS cell_x,
    count(*) AS accidents,
    coalesce(sum(mortos), 0)::BIGINT AS deaths
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM located)
GROUP BY ALL
