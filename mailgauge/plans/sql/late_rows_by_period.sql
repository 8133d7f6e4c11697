SELECT period_start, count(*) AS records, count(DISTINCT file_name) AS files,
       count(*) FILTER (delay > 28) AS late_records, avg(delay) AS avg_delay_days, max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, updated_at::DATE - period_start AS delay FROM extracts JOIN bucket_objects ON file_name = object_name)
WHERE period_start IS NOT NULL
GROUP BY ALL
