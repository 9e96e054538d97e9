-- uses: build_standard_cases json_records
WITH kept AS (SELECT r.* FROM json_records r SEMI JOIN build_standard_cases USING (record_id)),
styles AS (
    SELECT *, document ->> '$.Style' AS style, instr(style, ' v. ') AS cut FROM kept WHERE source = 'docket'
),
listed AS (
    SELECT case_key, record_id, place, lower(party ->> '$.type') AS side, party ->> '$.name' AS name
    FROM (
        SELECT *, unnest(json_extract(document, '$.parties[*]')) AS party,
               generate_subscripts(json_extract(document, '$.parties[*]'), 1) AS place
        FROM kept WHERE source = 'portal'
    )
    UNION ALL
    SELECT case_key, record_id, 1, 'plaintiff', left(style, cut - 1) FROM styles WHERE cut > 0
    UNION ALL
    SELECT case_key, record_id, 2, 'defendant', substr(style, cut + 4) FROM styles WHERE cut > 0
),
named AS (
    SELECT *, nullif(trim(side, ' '), '') AS party_type, trim(name, ' ') AS party_name,
           regexp_extract_all(replace(lower(party_name), '.', ''), '[\pL\p{Nd}]+') AS words,
           CASE
               WHEN words && ['llc', 'pllc', 'inc', 'ltd', 'corp', 'company', 'corporation'] THEN 0.99
               WHEN words && ['apartment', 'apartments', 'bank', 'capital', 'credit', 'financial', 'group', 'holdings',
                   'homes', 'insurance', 'management', 'properties', 'property', 'realty', 'rental', 'rentals',
                   'service', 'services'] THEN 0.9
               WHEN words && ['co', 'lp'] THEN 0.8
           END AS strongest
    FROM listed WHERE trim(name, ' ') <> ''
)
SELECT case_key, party_type,
       row_number() OVER (PARTITION BY case_key, party_type ORDER BY place)::INT AS ordinality_in_party_type,
       party_name,
       CASE WHEN strongest IS NOT NULL THEN 'entity' WHEN len(words) > 0 THEN 'person' END AS party_label,
       IF(len(words) > 0, coalesce(strongest, 0.9), NULL)::DOUBLE AS party_label_score, record_id
FROM named
