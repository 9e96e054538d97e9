-- uses: classify_evictions
SELECT *
FROM court_cases JOIN classify_evictions USING (case_key)
WHERE state = 'SC'
  AND clean_case_type = 'eviction'
  AND disposition = 'default judgment'
  AND year(date_disposed) = 2022
  AND eviction_type = 'non-commercial'
  AND eviction_type_certainty = 'certain'
