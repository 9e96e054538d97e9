-- uses: representation_classes
-- Every eviction with its own columns and those derived for reporting.
SELECT * REPLACE (
           CASE coalesce(judgment, 'appealed')
               WHEN 'not found/unserved' THEN 'unserved'
               WHEN 'transfer/change of venue' THEN 'transfer'
               ELSE coalesce(judgment, 'appealed')
           END AS judgment
       ),
       list_sum([amount FOR amount IN [principal_amount, other_amount] IF NOT isnan(amount)]) AS principal_plus_other,
       year(date_filed)::INT AS year_filed,
       year(date_disposed)::INT AS year_disposed
FROM evictions LEFT JOIN representation_classes USING (any_plaintiff_represented, any_defendant_represented)
