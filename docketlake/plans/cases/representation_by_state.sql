-- uses: derive_case_facts representation_classes
SELECT state, clean_case_type, representation, count(*) AS cases,
       count(*) FILTER (disposition = 'default judgment') / count(*) AS default_share,
       median(filing_to_judgment::DOUBLE) AS median_days
FROM court_cases
JOIN derive_case_facts USING (case_key)
LEFT JOIN representation_classes USING (any_plaintiff_represented, any_defendant_represented)
WHERE closed AND year(date_disposed) BETWEEN 2017 AND 2022
GROUP BY ALL
