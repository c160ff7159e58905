-- One least-squares line of happiness on GDP per territory.
SELECT entity, count(*) AS n_rows,
       if(count(DISTINCT gdp_per_capita) > 1, regr_slope(ladder_score, gdp_per_capita), NULL) AS slope,
       if(count(DISTINCT gdp_per_capita) > 1, regr_intercept(ladder_score, gdp_per_capita), NULL) AS intercept
FROM country_years
WHERE isfinite(gdp_per_capita) AND isfinite(ladder_score)
GROUP BY entity
