-- uses: cleaned_spellings
SELECT *, row_number() OVER (PARTITION BY plaintiff ORDER BY date_filed, case_key) AS filing_no,
       count(*) OVER (PARTITION BY plaintiff) AS plaintiff_cases
FROM (
    SELECT DISTINCT trim(clean_name, ' ') AS plaintiff, case_key, state, county, date_filed
    FROM parties JOIN court_cases USING (case_key) JOIN cleaned_spellings USING (party_name)
    WHERE party_type = 'plaintiff'
)
WHERE plaintiff <> ''
QUALIFY plaintiff_cases >= 10
