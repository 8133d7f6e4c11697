SELECT side, zip, count(*) AS records,
       CASE WHEN flags IS NULL THEN 'not_listed' WHEN flags = 0 THEN 'no_flag' ELSE 'conflict' END AS reason
FROM (SELECT 'origin' AS side, origin AS zip FROM kept UNION ALL SELECT 'dest', dest FROM kept WHERE dest <> '-1')
LEFT JOIN zip_flags USING (zip)
WHERE flag IS NULL
GROUP BY ALL
