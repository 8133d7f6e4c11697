WITH sides AS (
    SELECT prodt, rural_urban, count(*) AS n, avg(score) AS mean, var_samp(score) AS variance
    FROM measured
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT r.prodt, r.n AS rural_records, u.n AS urban_records, r.mean - u.mean AS gap,
       sqrt(r.variance / r.n + u.variance / u.n) AS std_error,
       round(abs(gap), 9) > round(1.96 * std_error, 9) AS significant
FROM sides r JOIN sides u ON r.prodt IS NOT DISTINCT FROM u.prodt
WHERE r.rural_urban = 'Yes' AND u.rural_urban = 'No'
