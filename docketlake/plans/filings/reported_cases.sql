-- The caseload lines, with cases added as a number.
SELECT county, date_range,
       IF(added SIMILAR TO ' *[-+.0-9eE]+ *' AND isfinite(TRY_CAST(added AS DOUBLE)), TRY_CAST(added AS DOUBLE), 0)
           AS cases
FROM court_reports
