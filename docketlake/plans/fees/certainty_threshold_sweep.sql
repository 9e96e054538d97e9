WITH residential AS (
    SELECT state, list(party_label_score) AS scores
    FROM court_cases JOIN parties USING (case_key)
    WHERE clean_case_type = 'eviction' AND party_type = 'defendant'
    GROUP BY case_key, state
    HAVING count(*) FILTER (party_label = 'entity') = 0
), trials AS (
    SELECT *, unnest([50, 60, 70, 80, 85, 90, 95, 99]) AS threshold_percent FROM residential
)
SELECT state, threshold_percent, count(*) AS residential,
       count(*) FILTER (len([score FOR score IN scores IF score < threshold_percent / 100]) = 0) AS certain,
       certain / count(*) AS kept_share
FROM trials
GROUP BY state, threshold_percent
