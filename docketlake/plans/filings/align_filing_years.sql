-- uses: daily_filing_series
WITH days AS (
    SELECT state, county, DATE '2020-01-01' + unnest(range(365))::INT AS calendar_date
    FROM (SELECT DISTINCT state, county FROM filings WHERE state IN ('SC', 'DE'))
)
SELECT state, county, calendar_date,
       (sum(filings) FILTER (series = '2016'))::BIGINT AS y2016,
       (sum(filings) FILTER (series = '2017'))::BIGINT AS y2017,
       (sum(filings) FILTER (series = '2018'))::BIGINT AS y2018,
       (sum(filings) FILTER (series = '2019'))::BIGINT AS y2019,
       (sum(filings) FILTER (series = '2020'))::BIGINT AS y2020,
       sum(filings) FILTER (series = 'avg') AS prior_avg
FROM days LEFT JOIN daily_filing_series USING (state, county, calendar_date)
GROUP BY ALL
