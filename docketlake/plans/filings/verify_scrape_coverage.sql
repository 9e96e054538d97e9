-- uses: reported_cases
WITH periods AS (
    SELECT upper(trim(county, ' ')) AS county,
           try_strptime(split_part(date_range, ' - ', 1), '%m/%d/%Y')::DATE AS period_start,
           try_strptime(split_part(date_range, ' - ', 2), '%m/%d/%Y')::DATE AS period_end,
           sum(cases) AS reported
    FROM reported_cases
    WHERE date_range SIMILAR TO '\d\d?/\d\d?/\d{4} - \d\d?/\d\d?/\d{4}'
    GROUP BY ALL
), counted AS (
    SELECT p.*, count(case_key) AS scraped
    FROM periods p
    LEFT JOIN court_cases c
        ON state = 'TX' AND upper(trim(c.county, ' ')) = p.county AND date_filed BETWEEN period_start AND period_end
    WHERE p.county IS NOT NULL AND period_start IS NOT NULL AND period_end IS NOT NULL
    GROUP BY ALL
)
SELECT *, IF(reported > 0, scraped / reported, NULL) AS coverage FROM counted
