-- uses: residential_defaults collect_defendants default_hearing_fees
SELECT *
FROM residential_defaults
JOIN collect_defendants USING (case_key)
JOIN (SELECT DISTINCT case_key, attorney_fees FROM default_hearing_fees WHERE attorney_fees > 0) USING (case_key)
