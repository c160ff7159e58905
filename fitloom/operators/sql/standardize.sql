-- Every distinct reading's z-scores within its region.
WITH cells AS (
    SELECT reading_id, region_id, generate_subscripts(measures, 1) AS place,
           unnest(list_transform(measures, lambda x: if(isfinite(x), x, NULL))) AS value
    FROM (
        SELECT DISTINCT reading_id, region_id,
               [*COLUMNS(* EXCLUDE (reading_id, region_id, observed_at, received_at))] AS measures
        FROM region_readings
    )
), scored AS (
    SELECT *, CASE
        WHEN value IS NULL THEN NULL
        WHEN min(value) OVER measure = max(value) OVER measure THEN 0
        ELSE (value - avg(value) OVER measure) / stddev_pop(value) OVER measure
    END AS z
    FROM cells
    WINDOW measure AS (PARTITION BY region_id, place)
)
SELECT reading_id, region_id, list(if(abs(z) < 1e-6, 0, z) ORDER BY place) AS z_scores
FROM scored
GROUP BY reading_id, region_id
