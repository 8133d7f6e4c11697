WITH binned AS (
    SELECT rural_urban, (len([b FOR b IN range(20) IF b / 20 <= score]) - 1 + (score > 1)::INTEGER)::INTEGER AS bin
    FROM measured
),
shares AS (
    SELECT rural_urban, bin, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY rural_urban) AS share
    FROM binned
    GROUP BY rural_urban, bin
)
SELECT *, sum(share) OVER (PARTITION BY rural_urban ORDER BY bin) AS cumulative_share
FROM shares
