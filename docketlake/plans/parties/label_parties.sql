WITH scored AS (
    SELECT *, regexp_extract_all(replace(lower(party_name), '.', ''), '[\pL\p{Nd}]+') AS words,
           CASE
               WHEN words && ['llc', 'pllc', 'inc', 'ltd', 'corp', 'company', 'corporation'] THEN 0.99
               WHEN words && ['apartment', 'apartments', 'bank', 'capital', 'credit', 'financial', 'group', 'holdings',
                   'homes', 'insurance', 'management', 'properties', 'property', 'realty', 'rental', 'rentals',
                   'service', 'services'] THEN 0.9
               WHEN words && ['co', 'lp'] THEN 0.8
           END AS strongest
    FROM parties
)
SELECT case_key, party_type, party_name,
       CASE WHEN strongest IS NOT NULL THEN 'entity' WHEN len(words) > 0 THEN 'person' END AS term_label,
       IF(len(words) > 0, coalesce(strongest, 0.9), NULL)::DOUBLE AS term_score
FROM scored
