SELECT case_key, scrape_id, scraped_at, judgment_information, hearing_information, appeal_date,
       count(DISTINCT scrape_id) OVER (PARTITION BY case_key) AS scrapes
FROM raw_cases
QUALIFY row_number() OVER (PARTITION BY case_key ORDER BY scraped_at DESC, scrape_id DESC) = 1
