SELECT prodt, rural_urban, count(*) AS records, avg(score) AS avg_score
FROM kept
GROUP BY ALL
