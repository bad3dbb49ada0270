SELECT
    uf, br, post, count(*) AS approx_accidents, (sum(count(*)) OVER ())::BIGINT AS total_accidents
FROM on_roads
GROUP BY uf, br, post
QUALIFY approx_accidents * 1000 >= total_accidents
