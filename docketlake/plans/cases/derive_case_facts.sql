-- uses: dedupe_cases
SELECT case_key,
       coalesce(
           list_has_any(
               [hearing.result FOR hearing IN hearing_information],
               ['Default Judgment', 'Judgment', 'Dismissed No Funds', 'Released', 'Payment Of Garnishment']
           ) OR regexp_matches(judgment_information.judgment, '[^ ]') OR appeal_date IS NOT NULL,
           false
       ) AS closed,
       (SELECT max(represented) FROM parties p WHERE p.case_key = c.case_key AND party_type = 'plaintiff')
           AS any_plaintiff_represented,
       (SELECT max(represented) FROM parties p WHERE p.case_key = c.case_key AND party_type = 'defendant')
           AS any_defendant_represented,
       (date_disposed - date_filed)::INT AS filing_to_judgment,
       (judgment_information.writ_date - date_disposed)::INT AS days_disposition_to_writ
FROM court_cases c LEFT JOIN dedupe_cases USING (case_key)
