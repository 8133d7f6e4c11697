SELECT ab.origin AS zip_a, ab.dest AS zip_b, ab.records AS records_ab, ba.records AS records_ba,
       ab.avg_score AS score_ab, ba.avg_score AS score_ba, ab.avg_days AS days_ab, ba.avg_days AS days_ba,
       CASE sign(round(score_ab, 9) - round(score_ba, 9)) WHEN -1 THEN 'ab' WHEN 1 THEN 'ba' ELSE 'equal' END
           AS worse_direction
FROM lanes ab JOIN lanes ba ON ab.origin = ba.dest AND ab.dest = ba.origin
WHERE ab.origin < ab.dest AND ab.records >= 3 AND ba.records >= 3
