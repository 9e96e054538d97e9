-- uses: csv_files
SELECT split_part(path, '/', 2) AS recipient, modified_at,
       unnest([cells[list_position(header, 'Surrogate Key')] FOR cells IN records]) AS surrogate_key
FROM csv_files
WHERE path LIKE 'delivered/%/%' AND list_contains(header, 'Surrogate Key')
