-- uses: json_records
WITH found AS (
    SELECT *,
           CASE source
               WHEN 'portal' THEN json_extract_string(document, ['state', 'county', 'case_number', 'case_type', 'filed',
                   'disposed', 'claim'])
               WHEN 'docket' THEN json_extract_string(document, ['ST', 'Locality', 'DocketNo', 'Type', 'FileDate',
                   'CloseDate', 'Amount'])
               WHEN 'registry' THEN json_extract_string(document, ['$.court.state', '$.court.county', '$.matter.id',
                   '$.matter.category', '$.matter.opened', '$.matter.closed', '$.matter.claim'])
           END AS raw,
           [nullif(trim(item, ' '), '') FOR item IN raw] AS field,
           [CASE
               WHEN source = 'portal' AND item SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(item, '%Y-%m-%d')
               WHEN source = 'docket' AND item SIMILAR TO '\d\d/\d\d/\d{4}' THEN try_strptime(item, '%m/%d/%Y')
               WHEN source = 'registry' AND item SIMILAR TO '\d{8}' THEN try_strptime(item, '%Y%m%d')
           END::DATE FOR item IN field[5:6]] AS dates,
           trim(translate(field[7], '$,', ''), ' ') AS amount
    FROM json_records
)
SELECT record_id, case_key, source,
       CASE
           WHEN source NOT IN ('portal', 'docket', 'registry') THEN 'unknown_source'
           WHEN document IS NULL THEN 'bad_payload'
           ELSE 'ok'
       END AS status,
       upper(field[1]) AS state, field[2] AS county, field[3] AS case_number,
       CASE
           WHEN lower(field[4]) IN ('rule to vacate', 'unlawful detainer', 'eviction', '61 - jp landlord tenant')
               THEN 'eviction'
           WHEN field[4] ILIKE '%debt%' THEN 'debt'
           WHEN field[4] ILIKE 'small claims' THEN 'small claims'
           WHEN field[4] IS NOT NULL THEN 'other'
       END AS clean_case_type,
       dates[1] AS date_filed, dates[2] AS date_disposed,
       IF(amount SIMILAR TO '[-+.0-9eE]+' AND isfinite(TRY_CAST(amount AS DOUBLE)), TRY_CAST(amount AS DOUBLE), NULL)
           AS principal_amount,
       list_where(
           ['date_filed', 'date_disposed', 'principal_amount'],
           [
               field[5] IS NOT NULL AND date_filed IS NULL,
               field[6] IS NOT NULL AND date_disposed IS NULL,
               field[7] IS NOT NULL AND principal_amount IS NULL
           ]
       ) AS invalid_fields
FROM found
