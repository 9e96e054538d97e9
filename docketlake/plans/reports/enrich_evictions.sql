-- uses: described_evictions
SELECT surrogate_key, county, principal_plus_other,
       year_filed, strftime(date_filed, '%m') AS month_filed,
       year_disposed, strftime(date_disposed, '%m') AS month_disposed,
       representation, judgment,
       (year_filed >= 2017) IS TRUE AS in_filed,
       (year_disposed >= 2017) IS TRUE AS in_disposed,
       (year_disposed BETWEEN 2017 AND 2022) IS TRUE AS in_closed,
       (in_closed AND days_disposition_to_writ >= 0) IS TRUE AS in_writs
FROM described_evictions
