-- uses: daily_filings_stream
SELECT state, county, filing_date, filings FROM daily_filings_stream WHERE filing_date <= DATE '2020-09-30'
