-- uses: standardize_sources json_records
-- Every Monday rebuilds the case table from all that it sees, and a case goes out the first time it is an eviction.
WITH landings AS (
    SELECT record_id, scraped_at, min((landed_at AT TIME ZONE 'UTC')::DATE) AS landed_on
    FROM scraped_records GROUP BY ALL
),
mondays AS (
    SELECT unnest(generate_series(min(landed_on), max(landed_on) + 10, INTERVAL 1 DAY))::DATE AS delivery_date
    FROM landings
),
cases_then AS (
    SELECT *
    FROM standardize_sources JOIN landings USING (record_id) JOIN mondays ON landed_on <= delivery_date - 4
    WHERE status = 'ok' AND dayname(delivery_date) = 'Monday'
    QUALIFY row_number() OVER (PARTITION BY delivery_date, case_key ORDER BY scraped_at DESC, record_id DESC) = 1
),
names AS (
    SELECT record_id, document ->> '$.Style' AS style, instr(style, ' v. ') AS cut,
           CASE
               WHEN source = 'docket' AND cut > 0 THEN [substr(style, cut + 4)]
               WHEN source = 'portal' THEN [
                   party ->> '$.name' FOR party IN json_extract(document, '$.parties[*]')
                   IF lower(trim(party ->> '$.type', ' ')) = 'defendant'
               ]
           END AS listed
    FROM json_records
)
SELECT case_key, delivery_date, record_id, state, county, case_number, date_filed,
       [trim(name, ' ') FOR name IN coalesce(listed, []) IF trim(name, ' ') <> ''] AS defendants
FROM cases_then JOIN names USING (record_id)
WHERE clean_case_type = 'eviction'
QUALIFY row_number() OVER (PARTITION BY case_key ORDER BY delivery_date) = 1
