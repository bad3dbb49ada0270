WITH cells AS (
    SELECT typed.ano, unnest([
        {column_name: 'id', text: id, lost: typed.id IS NULL},
        {column_name: 'horario', text: horario, lost: typed.data_horario IS NULL},
        {column_name: 'br', text: br, lost: typed.br IS NULL},
        {column_name: 'km', text: km, lost: typed.km IS NULL},
        {column_name: 'pessoas', text: pessoas, lost: typed.pessoas IS NULL},
        {column_name: 'mortos', text: mortos, lost: typed.mortos IS NULL},
        {column_name: 'feridos_leves', text: feridos_leves, lost: typed.feridos_leves IS NULL},
        {column_name: 'feridos_graves', text: feridos_graves, lost: typed.feridos_graves IS NULL},
        {column_name: 'ilesos', text: ilesos, lost: typed.ilesos IS NULL},
        {column_name: 'ignorados', text: ignorados, lost: typed.ignorados IS NULL},
        {column_name: 'feridos', text: feridos, lost: typed.feridos IS NULL},
        {column_name: 'veiculos', text: veiculos, lost: typed.veiculos IS NULL},
        {column_name: 'latitude', text: latitude, lost: typed.latitude IS NULL},
        {column_name: 'longitude', text: longitude, lost: typed.longitude IS NULL}
    ], recursive := true)
    FROM extract_readings
    WHERE complete
)
SELECT
    ano,
    column_name,
    sum(n)::BIGINT AS checked_rows,
    coalesce(sum(n) FILTER (lost), 0)::BIGINT AS lost_rows,
    coalesce(sum(n) FILTER (lost AND text = 'NA'), 0)::BIGINT AS lost_na_rows,
    coalesce(sum(n) FILTER (lost AND contains(text, ',')), 0)::BIGINT AS lost_comma_rows,
    first(text ORDER BY n DESC, text) FILTER (lost) AS top_lost_text
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY ano, column_name
