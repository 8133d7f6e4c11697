WITH weeks AS (
    SELECT rural_urban, period_start, count(*) AS records, avg(score) AS avg_score
    FROM measured
    WHERE rural_urban IN ('Yes', 'No') AND period_start IS NOT NULL
    GROUP BY ALL
)
SELECT w.rural_urban, w.period_start, w.records, w.avg_score,
       max(e.avg_score) FILTER (e.period_start = w.period_start - 7) AS previous_score,
       sum(e.avg_score * e.records) / sum(e.records) AS rolling_score
FROM weeks w JOIN weeks e ON e.rural_urban = w.rural_urban AND w.period_start - e.period_start BETWEEN 0 AND 27
GROUP BY 1, 2, 3, 4
