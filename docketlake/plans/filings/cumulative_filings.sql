-- uses: daily_filing_series
SELECT state, county, series, calendar_date,
       sum(filings) OVER (PARTITION BY state, county, series ORDER BY calendar_date) AS cumulative
FROM daily_filing_series
