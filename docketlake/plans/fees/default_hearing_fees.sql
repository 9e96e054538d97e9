WITH texts AS (
    SELECT DISTINCT scrape_id, case_key, len(hearing_information)::INT AS hearings,
           trim(translate(judgment_information.attorney_fees, '$,', ''), ' ') AS fee,
           trim(translate(judgment_information.costs, '$,', ''), ' ') AS cost
    FROM raw_cases
    WHERE hearing_information[-1].result = 'Default Judgment'
)
SELECT scrape_id, case_key, hearings,
       IF(fee SIMILAR TO '[-+.0-9eE]+' AND isfinite(TRY_CAST(fee AS DOUBLE)), TRY_CAST(fee AS DOUBLE), NULL)
           AS attorney_fees,
       IF(cost SIMILAR TO '[-+.0-9eE]+' AND isfinite(TRY_CAST(cost AS DOUBLE)), TRY_CAST(cost AS DOUBLE), NULL)
           AS costs
FROM texts
