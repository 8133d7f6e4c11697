SELECT if(rural_urban = 'Yes', 'Rural', 'Urban') AS origin_rural_label, count(*) AS records, avg(score) AS avg_score
FROM kept
WHERE rural_urban IN ('Yes', 'No')
GROUP BY ALL
