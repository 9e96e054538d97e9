-- uses: csv_files
WITH files AS (
    SELECT * EXCLUDE (records, clean_records), len(records) AS records,
           first(header) OVER (PARTITION BY folder ORDER BY modified_at, path) AS oldest
    FROM csv_files
),
twins AS (
    SELECT 'staging' || folder[5:] AS folder, any_value(oldest) AS standard,
           list('staging' || path[5:]) FILTER (header <> oldest) AS deviants
    FROM files WHERE path ^@ 'prod/' GROUP BY ALL
),
uploads AS (
    SELECT *, bool_or(header <> oldest) OVER (
               PARTITION BY folder ORDER BY modified_at, path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS is_blocked
    FROM files LEFT JOIN twins USING (folder)
)
SELECT path,
       CASE
           WHEN ends_with(path, '/') THEN 'skipped'
           WHEN header IS NULL THEN 'not_csv'
           WHEN len(header) = 0 OR widest > len(header) THEN 'unreadable'
           WHEN [replace(name, ' ', '_') FOR name IN header] <> [replace(name, ' ', '_') FOR name IN oldest]
               THEN 'staging_header'
           WHEN is_blocked THEN 'staging_folder'
           WHEN list_unique(clean_header) < len(clean_header) THEN 'name_clash'
           WHEN clean_header <> standard THEN 'prod_header'
           WHEN len([other FOR other IN deviants IF other <> path]) > 0 THEN 'prod_folder'
           ELSE 'accepted'
       END AS verdict,
       IF(verdict = 'accepted', records, 0) AS rows_written
FROM (SELECT path FROM lake_files WHERE path ^@ 'staging/') LEFT JOIN uploads USING (path)
