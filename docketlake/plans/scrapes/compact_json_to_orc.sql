-- uses: json_records
SELECT record_id, case_key,
       unnest(from_json(document, '{
           "state": "VARCHAR", "county": "VARCHAR", "case_number": "VARCHAR", "case_type": "VARCHAR",
           "filed": "VARCHAR", "disposed": "VARCHAR", "claim": "VARCHAR",
           "hearing_information": [{"date": "VARCHAR", "result": "VARCHAR"}],
           "parties": [{"type": "VARCHAR", "name": "VARCHAR"}]
       }'))
FROM json_records
WHERE source = 'portal' AND document IS NOT NULL
