-- Each CSV object with its header and records, as they are read and as they are cleaned. Quoting has to be sound.
WITH texts AS (
    SELECT path, modified_at, try(decode(content)) AS utf8,
           coalesce(
               regexp_replace(utf8, '^\x{FEFF}', ''),
               array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '')
           ) AS text
    FROM lake_files WHERE ends_with(path, '.csv')
),
lines AS (
    SELECT path, modified_at, IF(utf8 IS NULL, 'ISO-8859-1', 'UTF-8') AS encoding,
           [
               [
                   IF(cell ^@ '"', replace(cell[2:-2], '""', '"'), cell)
                   FOR cell IN regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1)
               ]
               FOR line IN regexp_extract_all(text, '(?:"[^"]*"|[^\n])+') IF line <> chr(13)
           ] AS lines
    FROM texts
),
files AS (
    SELECT *, coalesce(lines[1], []) AS header,
           [place FOR place IN range(1, len(header) + 1)
            IF header[place] <> 'Unnamed: 0' AND (place > 1 OR header[place] <> '')] AS kept
    FROM lines
)
SELECT path, modified_at, regexp_replace(path, '/[^/]*$', '') AS folder, encoding, header,
       list_max([len(line) FOR line IN lines]) AS widest,
       [[nullif(line[place], '') FOR place IN range(1, len(header) + 1)] FOR line IN lines[2:]] AS records,
       [replace(header[place], ' ', '_') FOR place IN kept] AS clean_header,
       [[nullif(translate(line[place], chr(10) || chr(13), ' '), '') FOR place IN kept] FOR line IN lines[2:]]
           AS clean_records
FROM files
