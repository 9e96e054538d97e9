-- uses: dated_filings
SELECT state, county,
       regexp_extract_all(docket_text, IF(state = 'SC', 'case_number=([^,]*)', 'case_id=([^,]*)'), 1)[1] AS case_id,
       filing_date
FROM dated_filings
WHERE is_eviction
