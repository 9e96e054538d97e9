WITH latest AS (
    SELECT row_id, IF(matched, tract, NULL) AS tract
    FROM geocodes
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY geocoded_at DESC) = 1
)
SELECT jurisdiction, tract, year, count(*) AS defendant_rows, sum(coalesce(party_count, 0))::BIGINT AS cases
FROM party_counts LEFT JOIN latest USING (row_id)
WHERE party_type = 'defendant' AND case_type = 'eviction'
GROUP BY ALL
