WITH sides AS (SELECT prodt, rural_urban, count(*) AS n, avg(score) AS mean FROM measured GROUP BY ALL),
products AS (
    SELECT r.prodt, r.n / sum(r.n) OVER () AS rural_share, u.n / sum(u.n) OVER () AS urban_share,
           r.mean AS rural_score, u.mean AS urban_score
    FROM sides r JOIN sides u ON r.prodt IS NOT DISTINCT FROM u.prodt
    WHERE r.rural_urban = 'Yes' AND u.rural_urban = 'No'
)
SELECT *, (rural_share - urban_share) * (rural_score + urban_score) / 2 AS mix_effect,
       (rural_score - urban_score) * (rural_share + urban_share) / 2 AS service_effect
FROM products
