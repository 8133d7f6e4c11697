WITH worst AS (
    SELECT summary, name, pct
    FROM shown
    WHERE flag = 'Yes' AND name IS NOT NULL AND pct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY summary ORDER BY round(pct / 100, 9), name) = 1
)
SELECT rural_pct, urban_pct,
       CASE WHEN rural_pct + urban_pct IS NOT NULL
            THEN round(rural_pct / 100, 9) < 0.89 AND round(urban_pct / 100, 9) < 0.89 END AS both_below_target,
       rural_days, urban_days, round(rural_days, 9) < round(urban_days, 9) AS rural_faster,
       d.name AS worst_district, d.pct AS worst_district_pct, p.name AS worst_product, p.pct AS worst_product_pct
FROM nationwide LEFT JOIN worst d ON d.summary = 'district' LEFT JOIN worst p ON p.summary = 'mailtype'
