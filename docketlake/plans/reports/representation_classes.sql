-- The class for each pair of flags.
SELECT *
FROM (
    VALUES (true, true, 'Both parties represented'),
           (false, false, 'Neither party represented'),
           (true, false, 'Plaintiff represented'),
           (false, true, 'Defendant represented')
) classes(any_plaintiff_represented, any_defendant_represented, representation)
