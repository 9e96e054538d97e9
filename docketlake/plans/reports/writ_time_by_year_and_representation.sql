-- uses: closed_evictions
SELECT county, year_disposed, representation,
       count(*) AS writs, median(writ_days) AS median_days, avg(writ_days) AS mean_days,
       (row_number() OVER (PARTITION BY county, year_disposed ORDER BY writs DESC, representation))::INT AS place
FROM closed_evictions
WHERE writ_days IS NOT NULL
GROUP BY county, year_disposed, representation
