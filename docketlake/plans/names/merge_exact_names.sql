-- uses: clean_party_names
SELECT jurisdiction, clean_name, row_id AS first_row_id, party_type, party_address, case_type, year,
       (sum(coalesce(party_count, 0)) OVER same_name)::BIGINT AS party_count, count(*) OVER same_name AS source_rows
FROM party_counts JOIN clean_party_names USING (row_id, jurisdiction)
WINDOW same_name AS (PARTITION BY jurisdiction, clean_name)
QUALIFY row_id = min(row_id) OVER same_name
