WITH labelled AS (
    SELECT flag AS rural_urban, score, true AS plain
    FROM kept LEFT JOIN listings ON zip = origin AND edition = 'current'
    UNION ALL SELECT rural_urban, score, false FROM kept
)
SELECT rural_urban, count(*) FILTER (plain) AS plain_records, avg(score) FILTER (plain) AS plain_avg_score,
       count(*) FILTER (NOT plain) AS unique_records, avg(score) FILTER (NOT plain) AS unique_avg_score
FROM labelled
GROUP BY rural_urban
