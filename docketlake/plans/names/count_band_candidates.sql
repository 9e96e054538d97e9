-- uses: name_positions
SELECT a.jurisdiction, a.clean_name, a.position, count(b.clean_name) AS candidates
FROM name_positions a
LEFT JOIN name_positions b
    ON b.jurisdiction = a.jurisdiction AND b.first_row_id > a.first_row_id
    AND 5 * b.position BETWEEN 4 * a.position AND 6 * a.position
GROUP BY ALL
