SELECT case_key,
       list(party_name ORDER BY place) AS defendants,
       list(party_label ORDER BY place) AS party_labels,
       list(party_label_score ORDER BY place) AS party_label_scores
FROM (
    SELECT *, row_number() OVER (ORDER BY ordinality_in_party_type, party_name, party_label, party_label_score) AS place
    FROM parties
    WHERE party_type = 'defendant'
)
GROUP BY case_key
