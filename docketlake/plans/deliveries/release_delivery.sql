-- uses: earlier_deliveries
WITH recipients(recipient) AS (VALUES ('aid_north'), ('aid_south')),
history AS (
    SELECT recipient, surrogate_key, (min(modified_at) AT TIME ZONE 'UTC')::DATE AS first_delivered_on
    FROM earlier_deliveries JOIN recipients USING (recipient) GROUP BY ALL
),
requested AS (SELECT recipient, surrogate_key, count(*) AS copies FROM recipients, evictions GROUP BY ALL)
SELECT *, 0::BIGINT AS released_rows FROM history
UNION ALL
SELECT recipient, surrogate_key, DATE '2023-07-03', copies
FROM requested r
ANTI JOIN history h ON h.recipient = r.recipient AND h.surrogate_key IS NOT DISTINCT FROM r.surrogate_key
