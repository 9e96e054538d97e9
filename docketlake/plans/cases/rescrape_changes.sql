WITH scrapes AS (
    SELECT DISTINCT scrape_id, case_key, scraped_at, timezone('UTC', scraped_at)::DATE AS scraped_on,
           coalesce(len(hearing_information), 0) AS hearings,
           judgment_information.judgment, judgment_information.attorney_fees
    FROM raw_cases
)
SELECT scrape_id, case_key, lag(scrape_id) OVER history AS previous_scrape_id,
       (scraped_on - lag(scraped_on) OVER history)::INT AS days_between,
       (hearings - lag(hearings) OVER history)::INT AS hearings_added,
       judgment IS DISTINCT FROM lag(judgment) OVER history AS judgment_changed,
       attorney_fees IS DISTINCT FROM lag(attorney_fees) OVER history AS fees_changed
FROM scrapes
WINDOW history AS (PARTITION BY case_key ORDER BY scraped_at, scrape_id)
QUALIFY previous_scrape_id IS NOT NULL
