-- uses: yearly_representation
SELECT county, TRY_CAST(year_disposed AS INT) AS year_disposed, unnest(['Landlord', 'Tenant']) AS party_type,
       unnest([landlord_rep_rate, tenant_rep_rate]) AS percent_represented
FROM yearly_representation y
WHERE y.year_disposed <> 'Total'
