-- uses: described_evictions
-- The cases that the report counts; writ_days is null unless a writ followed the close.
SELECT *, IF(days_disposition_to_writ >= 0, days_disposition_to_writ, NULL)::DOUBLE AS writ_days
FROM described_evictions
WHERE county IS NOT NULL AND year_disposed BETWEEN 2017 AND 2022
