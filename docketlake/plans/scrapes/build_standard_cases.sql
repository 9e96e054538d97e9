-- uses: standardize_sources json_records
SELECT s.case_key, record_id, scraped_at, state, county, case_number, clean_case_type, date_filed, date_disposed,
       principal_amount
FROM standardize_sources s JOIN json_records USING (record_id)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY s.case_key ORDER BY scraped_at DESC, record_id DESC) = 1
