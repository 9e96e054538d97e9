-- uses: daily_filing_window
SELECT state, county, series, min(calendar_date) AS week_start, count(*)::INT AS days, sum(filings) AS filings
FROM daily_filing_window
GROUP BY state, county, series, (calendar_date - DATE '2020-02-22') // 7
