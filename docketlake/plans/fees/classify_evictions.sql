SELECT case_key,
       IF(count(*) FILTER (party_label = 'entity') > 0, 'commercial', 'non-commercial') AS eviction_type,
       IF(count(*) FILTER (party_label_score < 0.9) > 0, 'uncertain', 'certain') AS eviction_type_certainty
FROM parties
WHERE party_type = 'defendant'
GROUP BY case_key
