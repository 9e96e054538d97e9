-- uses: dated_filings
SELECT state, county, filing_date, count(*) AS filings, max(posted_at) AS last_posted_at
FROM dated_filings
WHERE is_eviction AND filing_date IS NOT NULL
GROUP BY ALL
