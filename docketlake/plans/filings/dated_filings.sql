-- Every docket row with its filing date, its state's text, and whether it is an eviction.
SELECT *,
       IF(year BETWEEN 1 AND 9999, TRY(make_date(year, month, day)), NULL) AS filing_date,
       IF(state = 'SC', case_information, case_description) AS docket_text,
       (state = 'SC' AND docket_text LIKE '%Rule to Vacate%')
           OR (state = 'DE' AND docket_text LIKE '%61 - JP LANDLORD TENANT%'
               AND regexp_matches(docket_text, '(?s)^.{10}JP(13|9)')) AS is_eviction
FROM filings
