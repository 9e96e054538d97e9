-- uses: name_positions
SELECT jurisdiction, count(*) AS name_count,
       IF(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       IF(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       IF(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r_squared
FROM (SELECT jurisdiction, length(clean_name) AS x, position - 33 * x AS y FROM name_positions)
GROUP BY jurisdiction
