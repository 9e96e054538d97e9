-- uses: dated_filings
SELECT state, county, count(*) AS filings,
       quantile_cont(days::DOUBLE, 0.5) AS median_lag, quantile_cont(days::DOUBLE, 0.9) AS p90_lag,
       count(*) FILTER (days > (11 - isodow(filing_date)) % 7) AS missed_load
FROM (SELECT *, timezone('UTC', posted_at)::DATE - filing_date AS days FROM dated_filings)
WHERE filing_date IS NOT NULL
GROUP BY ALL
