-- uses: name_positions
-- A common subsequence grows letter by letter: item k of the list is where the shortest prefix with k matches ends.
WITH candidates AS (
    SELECT a.jurisdiction, a.clean_name AS earlier_name, b.clean_name AS later_name,
           length(a.clean_name) + length(b.clean_name) AS total
    FROM name_positions a JOIN name_positions b
      ON a.jurisdiction = b.jurisdiction AND a.first_row_id < b.first_row_id
     AND 5 * b.position BETWEEN 4 * a.position AND 6 * a.position
    -- Only a shortcut, and only for ASCII, since this distance counts bytes.
    WHERE strlen(a.clean_name || b.clean_name) > total OR 200 * levenshtein(a.clean_name, b.clean_name) <= 41 * total
),
scored AS (
    SELECT *, len(list_reduce(
               [[unicode(letter)::BIGINT] FOR letter IN string_split(earlier_name, '')],
               lambda ends, letter: list_filter([0] || [
                   least(ends[k + 1], reached + nullif(instr(later_name[reached + 1:], chr(letter[1]::INT)), 0))
                   FOR reached, k IN ends
               ], lambda reached: reached IS NOT NULL),
               [0::BIGINT]
           )) - 1 AS common
    FROM candidates
)
SELECT jurisdiction, earlier_name, later_name, round_even(200 * common / total, 0)::INT AS score
FROM scored WHERE 400 * common >= 159 * total
