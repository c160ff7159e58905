-- The country years that have both a score and a GDP.
SELECT *
FROM country_years
WHERE NOT isnan(ladder_score) AND NOT isnan(gdp_per_capita)
