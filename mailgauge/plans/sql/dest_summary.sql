SELECT if(dest_flag = 'Yes', 'Rural', 'Urban') AS dest_rural_label, count(*) AS records, avg(score) AS avg_score
FROM kept
WHERE dest_flag IN ('Yes', 'No')
GROUP BY ALL
