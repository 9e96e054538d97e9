-- uses: closed_evictions
SELECT county, representation, count(filing_to_judgment) AS cases,
       median(filing_to_judgment::DOUBLE) AS median_days, avg(filing_to_judgment) AS mean_days,
       (row_number() OVER (PARTITION BY county ORDER BY cases DESC, representation))::INT AS place
FROM closed_evictions
GROUP BY county, representation
