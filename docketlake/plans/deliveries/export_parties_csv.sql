SELECT * REPLACE (
    nullif(party_type, '') AS party_type,
    nullif(party_name, '') AS party_name,
    nullif(party_label, '') AS party_label,
    nullif(party_address, '') AS party_address
)
FROM parties
