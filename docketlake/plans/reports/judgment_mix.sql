-- uses: described_evictions
WITH shares AS (
    SELECT county, representation, judgment, count(*) AS cases,
           round_even(1000 * cases / sum(cases) OVER (PARTITION BY county, representation), 0) AS thousandths
    FROM described_evictions
    WHERE year_filed BETWEEN 2016 AND 2022
      AND county IS NOT NULL AND date_disposed IS NOT NULL AND representation IS NOT NULL
    GROUP BY county, representation, judgment
), ranks AS (
    SELECT county, judgment,
           (row_number() OVER (PARTITION BY county ORDER BY avg(thousandths) DESC, judgment))::INT AS judgment_rank
    FROM shares
    GROUP BY county, judgment
)
SELECT county, representation, judgment, cases, thousandths / 1000 AS rate, thousandths / 10 AS percents, judgment_rank
FROM shares JOIN ranks USING (county, judgment)
