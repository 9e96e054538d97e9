-- uses: representation_shares duration_by_representation writ_time_by_representation writ_time_by_year
-- uses: yearly_representation
WITH figures AS (
    SELECT county, 'shares' AS section, representation AS label,
           unnest(['cases', 'percent']) AS measure, unnest([cases, "percent"]) AS figure
    FROM representation_shares
    UNION ALL
    SELECT county, 'duration', representation,
           unnest(['cases', 'median_days', 'mean_days']), unnest([cases, median_days, mean_days])
    FROM duration_by_representation
    UNION ALL
    SELECT county, 'writ_class', representation,
           unnest(['writs', 'median_days', 'mean_days']), unnest([writs, median_days, mean_days])
    FROM writ_time_by_representation
    UNION ALL
    SELECT county, 'writ_year', year_disposed,
           unnest(['writs', 'median_days', 'mean_days']), unnest([writs, median_days, mean_days])
    FROM writ_time_by_year
    UNION ALL
    SELECT county, 'yearly', year_disposed,
           unnest(['dispositions', 'landlords_represented', 'tenants_represented', 'landlord_rep_rate',
               'tenant_rep_rate']),
           unnest([dispositions, landlords_represented, tenants_represented, landlord_rep_rate, tenant_rep_rate])
    FROM yearly_representation
), shown AS (
    SELECT *,
           IF(measure = 'mean_days' OR (measure = 'median_days' AND label = 'Total'), round_even(figure, 0), figure)
               AS n
    FROM figures
)
SELECT county, section, coalesce(label, 'NA') AS row_label, measure,
       coalesce(
           IF(n = floor(n), n::BIGINT::VARCHAR, n::VARCHAR)
               || IF(measure LIKE '%days', ' days', '')
               || IF(measure SIMILAR TO 'percent|.*rate', '%', ''),
           'n/a'
       ) AS cell
FROM shown
