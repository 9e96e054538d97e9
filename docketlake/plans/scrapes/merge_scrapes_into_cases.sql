-- uses: build_standard_cases
SELECT *, 'kept' AS merge_action
FROM court_cases c
WHERE NOT EXISTS (FROM build_standard_cases n WHERE n.case_key = c.case_key AND scraped_at > updated_at)
UNION ALL
SELECT case_key, coalesce(n.case_number, c.case_number), coalesce(n.state, c.state), coalesce(n.county, c.county),
       coalesce(n.clean_case_type, c.clean_case_type), coalesce(n.date_filed, c.date_filed),
       coalesce(n.date_disposed, c.date_disposed), disposition, coalesce(n.principal_amount, c.principal_amount),
       scraped_at, 'updated'
FROM court_cases c JOIN build_standard_cases n USING (case_key)
WHERE scraped_at > updated_at
UNION ALL
SELECT case_key, case_number, state, county, clean_case_type, date_filed, date_disposed, NULL, principal_amount,
       scraped_at, 'inserted'
FROM build_standard_cases ANTI JOIN court_cases USING (case_key)
