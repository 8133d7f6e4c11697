SELECT if(summary = 'origin', 'Sending (Origin)', 'Receiving (Destination)') AS type, label AS origin_rural_label,
       records, pct AS avg_score_pct
FROM shown
WHERE summary IN ('origin', 'dest')
