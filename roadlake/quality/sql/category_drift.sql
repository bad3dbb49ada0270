WITH shares AS (
    SELECT
        column_name, ano, value,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, ano) AS share
    FROM silver UNPIVOT (
        value FOR column_name
        IN (uf, tipo_acidente, classificacao_acidente, causa_acidente, condicao_tempo)
    )
    GROUP BY column_name, ano, value
),
changes AS (
    SELECT *, coalesce(share, 0) - coalesce(earlier_share, 0) AS change
    FROM shares
    FULL JOIN (SELECT column_name, ano + 1 AS ano, value, share AS earlier_share FROM shares)
        USING (column_name, ano, value)
)
SELECT
    column_name,
    ano,
    sum(abs(change)) / 2 AS shift,
    count(*) FILTER (earlier_share IS NULL) AS new_values,
    count(*) FILTER (share IS NULL) AS gone_values,
    first(value ORDER BY abs(change) DESC, value) AS top_value,
    first(change ORDER BY abs(change) DESC, value) AS top_change
FROM changes
GROUP BY column_name, ano
HAVING count(share) > 0 AND count(earlier_share) > 0
