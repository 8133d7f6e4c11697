WITH sides AS (
    SELECT summary, name, rural_urban, is_new, count(*) AS n, avg(score) AS mean_score, avg(days) AS mean_days,
           avg(score_plus_1) AS mean_plus_1
    FROM summary_rows JOIN counted_files USING (file_name)
    GROUP BY ALL
)
SELECT summary, name, rural_urban, sum(n)::BIGINT AS records, avg(mean_score) AS avg_score, avg(mean_days) AS avg_days,
       avg(mean_plus_1) AS avg_score_plus_1
FROM sides
GROUP BY ALL
