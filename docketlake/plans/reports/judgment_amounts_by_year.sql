-- uses: closed_evictions
SELECT county, year_disposed, count(*) AS cases, count(principal_plus_other) AS cases_with_amount,
       sum(principal_plus_other) AS total_amount, avg(principal_plus_other) AS mean_amount,
       median(principal_plus_other) AS median_amount
FROM closed_evictions
GROUP BY ALL
