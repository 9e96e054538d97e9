-- uses: daily_filing_series
SELECT state, county, series, last_day(calendar_date) AS month_end, sum(filings) AS filings,
       10000 * sum(filings) / nullif(max(renter_households), 0) AS rate
FROM daily_filing_series
GROUP BY ALL
