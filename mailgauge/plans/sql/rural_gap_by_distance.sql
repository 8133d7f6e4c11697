SELECT abs(try_cast(regexp_extract(origin, '^[0-9]') AS INT)
           - try_cast(regexp_extract(dest, '^[0-9]') AS INT)) AS zones,
       count(*) FILTER (rural_urban = 'Yes') AS rural_records, count(*) FILTER (rural_urban = 'No') AS urban_records,
       avg(score) FILTER (rural_urban = 'Yes') AS rural_score, avg(score) FILTER (rural_urban = 'No') AS urban_score,
       avg(avg_days_to_delr) FILTER (rural_urban = 'Yes') AS rural_days,
       avg(avg_days_to_delr) FILTER (rural_urban = 'No') AS urban_days
FROM measured
WHERE rural_urban IN ('Yes', 'No')
GROUP BY ALL
