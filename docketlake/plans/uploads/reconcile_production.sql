-- uses: csv_files ingest_uploads
WITH staged AS (SELECT path AS upload, 'prod' || path[8:] AS twin, verdict FROM ingest_uploads),
due AS (
    SELECT twin AS path, clean_header AS header, clean_records AS records
    FROM csv_files JOIN staged ON upload = path WHERE verdict = 'accepted'
),
held AS (SELECT path, header, records FROM csv_files WHERE path ^@ 'prod/'),
balances AS (
    SELECT path, sum(sign) AS lacking
    FROM (
        SELECT path, unnest(records) AS cells, 1 AS sign FROM due
        UNION ALL
        SELECT path, unnest(records), -1 FROM held
    )
    GROUP BY path, cells
),
totals AS (
    SELECT path, sum(greatest(lacking, 0)) AS missing, sum(greatest(-lacking, 0)) AS surplus FROM balances GROUP BY path
)
SELECT path,
       CASE
           WHEN due.header IS NULL THEN IF(path IN (SELECT twin FROM staged), 'rejected_upload', 'no_upload')
           WHEN held.header IS NULL THEN 'missing'
           WHEN due.header = held.header AND due.records IS NOT DISTINCT FROM held.records THEN 'current'
           ELSE 'stale'
       END AS found,
       IF(due.header IS NULL, NULL, coalesce(missing, 0))::BIGINT AS missing_records,
       IF(due.header IS NULL, NULL, coalesce(surplus, 0))::BIGINT AS surplus_records,
       coalesce(due.header, held.header) AS header, len(coalesce(due.records, held.records)) AS records
FROM due FULL JOIN held USING (path) LEFT JOIN totals USING (path)
