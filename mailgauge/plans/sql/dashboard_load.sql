SELECT summary, name, flag, label, records, pct AS avg_score_pct,
       CASE WHEN summary = 'mailtype' THEN substring(name, 1, 45) END AS mail_simple
FROM shown
WHERE if(summary = 'district', pct IS NOT NULL, flag IS NOT NULL)
