-- uses: json_records
SELECT source, timezone('UTC', scraped_at)::DATE AS scrape_date,
       count(document) AS landed,
       count(*) - count(document) AS quarantined,
       count(DISTINCT case_key) FILTER (document IS NOT NULL) AS cases
FROM json_records
GROUP BY ALL
