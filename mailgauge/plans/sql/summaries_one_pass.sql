SELECT summary, name, rural_urban, records, avg_score, avg_days, avg_score_plus_1
FROM all_summaries
