-- uses: reported_cases
WITH wanted AS (
    SELECT DISTINCT date_range,
           unnest(['Oskaminster', 'Hesenwood', 'Fort Bramevbrook', 'Freyowcombe', 'Sorolea', 'Rudarmere', 'Kesolmoor',
               'Embewold', 'Brenithgarth']) AS county
    FROM court_reports
    WHERE date_range IS NOT NULL
)
SELECT county, date_range AS timeframe, coalesce(sum(cases), 0) AS civil_cases
FROM wanted LEFT JOIN reported_cases USING (county, date_range)
GROUP BY ALL
