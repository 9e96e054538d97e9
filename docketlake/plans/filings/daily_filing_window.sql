-- uses: daily_filing_series
SELECT state, county, series, calendar_date, filings
FROM daily_filing_series
WHERE calendar_date BETWEEN DATE '2020-02-22' AND DATE '2020-04-15'
