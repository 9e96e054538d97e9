SELECT * FROM filings WHERE state = 'SC' OR (state = 'DE' AND regexp_matches(case_description, '(?s)^.{10}JP(13|9)'))
