-- uses: closed_evictions
SELECT county, representation, count(*) AS cases,
       round_even(1000 * cases / sum(cases) OVER (PARTITION BY county), 0) / 10 AS "percent",
       (row_number() OVER (PARTITION BY county ORDER BY cases DESC, representation))::INT AS place
FROM closed_evictions
GROUP BY county, representation
