WITH marked AS (
    SELECT prodt, isnan(score) OR isnan(score_plus_1) OR isnan(avg_days_to_delr) AS is_nan,
           NOT isnan(score) AND score NOT BETWEEN 0 AND 1 AS is_out_of_range,
           NOT isnan(score) AND score_plus_1 < score AS is_inverted, avg_days_to_delr < 0 AS is_negative
    FROM kept
)
SELECT prodt, count(*) AS records, count(*) FILTER (is_nan) AS not_a_number,
       count(*) FILTER (is_out_of_range) AS score_out_of_range, count(*) FILTER (is_inverted) AS plus_1_below_score,
       count(*) FILTER (is_negative) AS negative_days,
       count(*) FILTER (is_nan OR is_out_of_range OR is_inverted OR is_negative) AS faulty
FROM marked
GROUP BY prodt
