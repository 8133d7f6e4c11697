SELECT zip[1:3] AS area, flag, count(*) AS zips, count(origin) AS reported, count(*) FILTER (any_kept) AS usable,
       count(*) FILTER (any_kept) / count(*) AS usable_share
FROM zip_flags LEFT JOIN (SELECT origin, bool_or(usable) AS any_kept FROM delivered GROUP BY origin) ON origin = zip
WHERE regexp_full_match(zip, '[0-9]{5}') AND flag IN ('Yes', 'No')
GROUP BY ALL
