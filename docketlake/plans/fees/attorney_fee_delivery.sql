-- uses: attorney_fee_cases
SELECT case_key, case_number, county, date_filed, date_disposed,
       array_to_string([coalesce(item, '') FOR item IN defendants], ', ') AS defendants,
       array_to_string([coalesce(item, '') FOR item IN party_labels], ', ') AS party_labels,
       attorney_fees
FROM attorney_fee_cases
