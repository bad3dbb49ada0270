WITH RECURSIVE dense AS (
    SELECT
        {y: floor(latitude * 100)::INTEGER, x: floor(longitude * 100)::INTEGER} AS cell,
        count(*) AS accidents
    FROM located
    GROUP BY cell
    QUALIFY accidents * count(*) OVER () >= 2 * sum(count(*)) OVER ()
),
touching AS (
    SELECT a.cell, b.cell AS neighbour
    FROM dense a
    JOIN dense b ON b.cell.y BETWEEN a.cell.y - 1 AND a.cell.y + 1 AND abs(a.cell.x - b.cell.x) <= 1
),
reach AS (
    SELECT cell, cell AS reached FROM dense
    UNION
    SELECT reach.cell, neighbour FROM reach JOIN touching ON touching.cell = reached
),
zoned AS (SELECT cell, min(reached) AS first_cell FROM reach GROUP BY cell)
SELECT
    cell.y AS cell_y,
    cell.x AS cell_x,
    accidents,
    first_cell.y AS zone_y,
    first_cell.x AS zone_x,
    count(*) OVER (PARTITION BY first_cell) AS zone_cells,
    (sum(accidents) OVER (PARTITION BY first_cell))::BIGINT AS zone_accidents
FROM dense JOIN zoned USING (cell)
