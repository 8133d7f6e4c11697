SELECT (row_number() OVER (ORDER BY round(avg_score, 9), origin, dest))::INTEGER AS position, origin AS orgn_zip_5,
       dest AS dest_zip_5, records, avg_score, avg_days
FROM lanes
WHERE records >= 3 AND 'Yes' IN (rural_urban, dest_flag)
QUALIFY position <= 100
