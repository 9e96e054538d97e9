-- uses: representation_shares
SELECT county, measure,
       sum(IF(representation LIKE 'Both%', figure, 0)) AS both_parties_represented,
       sum(IF(representation LIKE 'Neither%', figure, 0)) AS neither_party_represented,
       sum(IF(representation LIKE 'Plaintiff%', figure, 0)) AS plaintiff_represented,
       sum(IF(representation LIKE 'Defendant%', figure, 0)) AS defendant_represented,
       sum(IF(representation IS NULL, figure, 0)) AS representation_unknown
FROM (
    SELECT county, representation, unnest(['cases', 'percent']) AS measure, unnest([cases, "percent"]) AS figure
    FROM representation_shares
)
GROUP BY ALL
