-- uses: closed_evictions
SELECT county, coalesce(year_disposed::VARCHAR, 'Total') AS year_disposed,
       count(*) AS writs, median(writ_days) AS median_days, avg(writ_days) AS mean_days
FROM closed_evictions e
WHERE writ_days IS NOT NULL
GROUP BY county, ROLLUP (e.year_disposed)
