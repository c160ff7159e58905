-- Each year's least-squares line of GDP on happiness among the happier territories.
SELECT survey_year, count(*) AS n_rows,
       if(count(DISTINCT ladder_score) > 1, regr_slope(gdp_per_capita, ladder_score), NULL) AS slope,
       if(count(DISTINCT ladder_score) > 1, regr_intercept(gdp_per_capita, ladder_score), NULL) AS intercept
FROM country_years
WHERE isfinite(gdp_per_capita) AND isfinite(ladder_score) AND ladder_score > 4.5
GROUP BY survey_year
