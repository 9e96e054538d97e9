-- uses: daily_filings_stream
-- Each county's count per series and day of the common calendar, with the households that the series is rated by.
WITH years AS (
    SELECT DISTINCT state, county, year, year < max(year) OVER (PARTITION BY state, county) AS is_prior
    FROM filings
    WHERE state IN ('SC', 'DE') AND year IS NOT NULL
), days AS (
    SELECT y.*, coalesce(d.filings, 0)::DOUBLE AS filings, renter_households
    FROM (SELECT *, DATE '2020-01-01' + unnest(range(365))::INT AS calendar_date FROM years) y
    LEFT JOIN households USING (state, county, year)
    LEFT JOIN daily_filings_stream d
        ON d.state = y.state AND d.county = y.county AND year(filing_date) = y.year
        AND month(filing_date) = month(calendar_date) AND day(filing_date) = day(calendar_date)
)
SELECT state, county, year::VARCHAR AS series, calendar_date, filings, renter_households FROM days
UNION ALL
SELECT state, county, 'avg', calendar_date, avg(filings) FILTER (is_prior), avg(renter_households) FILTER (is_prior)
FROM days
GROUP BY state, county, calendar_date
