-- Each distinct record, with its payload as a document if that is one complete JSON object.
SELECT DISTINCT record_id, case_key, source, scraped_at,
       IF(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS document
FROM scraped_records
