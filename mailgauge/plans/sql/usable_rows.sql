SELECT *
FROM extracts
WHERE orgn_zip_5 <> '-1' AND score IS NOT NULL AND overall_moe <= 0.05 AND NOT isnan(overall_moe)
