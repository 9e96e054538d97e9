-- uses: closed_evictions
SELECT county, count(*) AS closed_cases,
       count(*) FILTER (any_plaintiff_represented) AS landlord_cases,
       round_even(1000 * landlord_cases / closed_cases, 0) / 10 AS landlord_percent,
       count(*) FILTER (any_defendant_represented) AS tenant_cases,
       round_even(1000 * tenant_cases / closed_cases, 0) / 10 AS tenant_percent,
       count(*) FILTER (representation LIKE 'Both%') AS both_cases,
       round_even(1000 * both_cases / closed_cases, 0) / 10 AS both_percent,
       count(*) FILTER (representation LIKE 'Neither%') AS neither_cases,
       round_even(1000 * neither_cases / closed_cases, 0) / 10 AS neither_percent,
       count(*) FILTER (representation LIKE 'Plaintiff%') AS plaintiff_only_cases,
       round_even(1000 * plaintiff_only_cases / closed_cases, 0) / 10 AS plaintiff_only_percent,
       count(*) FILTER (representation LIKE 'Defendant%') AS defendant_only_cases,
       round_even(1000 * defendant_only_cases / closed_cases, 0) / 10 AS defendant_only_percent
FROM closed_evictions
GROUP BY county
