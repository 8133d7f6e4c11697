WITH daily AS (
    SELECT orgn_dist_name, rural_urban, batch_day, count(*) AS n, avg(score) AS mean_score,
           count(avg_days_to_delr) AS n_days, avg(avg_days_to_delr) AS mean_days
    FROM kept JOIN stored_files USING (file_name)
    GROUP BY ALL
)
SELECT orgn_dist_name, rural_urban, count(*) AS runs, sum(n)::BIGINT AS records,
       sum(n * mean_score) / sum(n) AS true_score,
       list_reduce(list(mean_score ORDER BY batch_day), lambda v, m: (v + m) / 2) AS merged_score,
       sum(n_days * mean_days) / sum(n_days) AS true_days,
       list_reduce(list(mean_days ORDER BY batch_day) FILTER (n_days > 0), lambda v, m: (v + m) / 2) AS merged_days
FROM daily
GROUP BY orgn_dist_name, rural_urban
