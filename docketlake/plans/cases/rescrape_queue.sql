WITH visits AS (
    SELECT case_key, max(scraped_on) AS last_scraped_on
    FROM (SELECT case_key, timezone('UTC', scraped_at)::DATE AS scraped_on FROM raw_cases)
    WHERE scraped_on <= DATE '2023-06-29'
    GROUP BY case_key
)
SELECT case_key, state, county, last_scraped_on, (DATE '2023-06-29' - last_scraped_on)::INT AS stale_days,
       row_number() OVER (PARTITION BY state, county ORDER BY last_scraped_on NULLS FIRST, case_key) AS queue_no
FROM court_cases LEFT JOIN visits USING (case_key)
WHERE clean_case_type = 'eviction' AND date_disposed IS NULL AND (stale_days IS NULL OR stale_days >= 7)
