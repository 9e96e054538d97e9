-- uses: earlier_deliveries
SELECT loaded_on + (8 - isodow(loaded_on))::INT AS delivery_date, surrogate_key, case_number, county, defendant_name,
       date_filed
FROM evictions e
ANTI JOIN earlier_deliveries d ON recipient = 'aid_north' AND d.surrogate_key IS NOT DISTINCT FROM e.surrogate_key
QUALIFY loaded_on = min(loaded_on) OVER (PARTITION BY surrogate_key)
