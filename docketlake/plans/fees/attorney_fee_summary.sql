-- uses: attorney_fee_cases
SELECT county, count(*) AS cases, count(*) FILTER (fees > 1) AS conflicting_cases,
       sum(fee) AS total_fees, avg(fee) AS mean_fee, median(fee) AS median_fee, max(fee) AS max_fee
FROM (SELECT county, max(attorney_fees) AS fee, count(*) AS fees FROM attorney_fee_cases GROUP BY case_key, county)
GROUP BY county
