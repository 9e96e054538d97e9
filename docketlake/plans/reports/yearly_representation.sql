-- uses: closed_evictions
SELECT county, coalesce(year_disposed::VARCHAR, 'Total') AS year_disposed, count(*) AS dispositions,
       count(*) FILTER (any_plaintiff_represented) AS landlords_represented,
       count(*) FILTER (any_defendant_represented) AS tenants_represented,
       round_even(1000 * landlords_represented / dispositions, 0) / 10 AS landlord_rep_rate,
       round_even(1000 * tenants_represented / dispositions, 0) / 10 AS tenant_rep_rate
FROM closed_evictions e
GROUP BY county, ROLLUP (e.year_disposed)
