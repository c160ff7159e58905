-- GDP fitted on happiness in z-scored units, for the happier territories of 2018.
WITH scored AS (
    SELECT entity,
           coalesce((ladder_score - avg(ladder_score) OVER ()) / nullif(stddev_pop(ladder_score) OVER (), 0), 0)
               AS ladder_z,
           coalesce((gdp_per_capita - avg(gdp_per_capita) OVER ()) / nullif(stddev_pop(gdp_per_capita) OVER (), 0), 0)
               AS gdp_z
    FROM country_years
    WHERE survey_year = 2018 AND isfinite(gdp_per_capita) AND isfinite(ladder_score) AND ladder_score > 4.5
)
SELECT *, avg(ladder_z * gdp_z) OVER () AS slope, slope * ladder_z AS predicted_z
FROM scored
