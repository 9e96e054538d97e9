SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY date_filed, case_number) AS line_no,
       date_filed, case_number
FROM (
    SELECT 'req_evictions' AS table_name, date_filed, case_number FROM evictions
    UNION ALL
    SELECT 'req_cases', date_filed, case_number FROM court_cases
)
