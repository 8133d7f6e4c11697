WITH rural AS (
    SELECT origin AS zip, score, period_start, max(period_start) OVER (PARTITION BY origin) AS latest_period
    FROM measured
    WHERE rural_urban = 'Yes'
)
SELECT zip, latest_period, count(*) FILTER (period_start = latest_period) AS latest_records,
       avg(score) FILTER (period_start = latest_period) AS latest_score,
       avg(score) FILTER (period_start < latest_period) AS earlier_score
FROM rural
GROUP BY zip, latest_period
HAVING round(latest_score, 9) < 0.89
