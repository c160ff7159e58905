-- The territories of 2018 with a happiness score above 4.5.
SELECT entity, survey_year, ladder_score, gdp_per_capita
FROM country_years
WHERE survey_year = 2018 AND isfinite(ladder_score) AND ladder_score > 4.5
