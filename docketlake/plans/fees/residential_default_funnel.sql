-- uses: classify_evictions
SELECT state, year(date_disposed)::INT AS year_disposed,
       count(*) AS evictions,
       count(*) FILTER (disposition = 'default judgment') AS defaults,
       count(eviction_type) AS with_defendants,
       count(*) FILTER (eviction_type = 'non-commercial') AS residential,
       count(*) FILTER (eviction_type = 'non-commercial' AND eviction_type_certainty = 'certain') AS certain
FROM court_cases c
LEFT JOIN classify_evictions e ON e.case_key = c.case_key AND disposition = 'default judgment'
WHERE clean_case_type = 'eviction' AND date_disposed IS NOT NULL
GROUP BY ALL
