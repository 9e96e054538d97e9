-- uses: closed_evictions
SELECT county, year_disposed, min(writ_days) AS q0, quantile_cont(writ_days, 0.25) AS q25, median(writ_days) AS q50,
       quantile_cont(writ_days, 0.75) AS q75, max(writ_days) AS q100
FROM closed_evictions
WHERE writ_days IS NOT NULL
GROUP BY ALL
