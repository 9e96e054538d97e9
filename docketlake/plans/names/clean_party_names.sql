-- uses: cleaned_spellings
SELECT row_id, jurisdiction, clean_name FROM party_counts JOIN cleaned_spellings USING (party_name)
