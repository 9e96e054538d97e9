WITH cases AS (FROM court_cases WHERE clean_case_type = 'eviction' AND county IS NOT NULL)
SELECT state, county, date_filed AS court_date, count(*) AS filed,
       (SELECT count(*) FROM cases d WHERE d.state = f.state AND d.county = f.county AND d.date_disposed = f.date_filed)
           AS disposed
FROM cases f
WHERE date_filed IS NOT NULL
GROUP BY state, county, date_filed
