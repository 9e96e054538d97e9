SELECT state, county, party_name, party_type, party_address, clean_case_type AS case_type,
       year(date_filed)::INT AS year, count(DISTINCT case_key) AS party_count
FROM parties JOIN court_cases USING (case_key)
WHERE party_name IS NOT NULL
GROUP BY ALL
