-- uses: closed_evictions representation_classes
SELECT county, representation, count(writ_days) AS writs, median(writ_days) AS median_days, avg(writ_days) AS mean_days
FROM (
    SELECT county, representation, writ_days FROM closed_evictions WHERE writ_days IS NOT NULL
    UNION ALL
    SELECT county, 'Total', writ_days FROM closed_evictions
    UNION ALL
    SELECT DISTINCT county, unnest((SELECT list(representation) FROM representation_classes)), NULL
    FROM closed_evictions
)
GROUP BY ALL
