-- Daily counts, mean, deviation and extremes of every measure, copies counting once.
WITH cells AS (
    SELECT *, if(isfinite(value), value, NULL) AS finite
    FROM (SELECT DISTINCT * FROM region_readings) UNPIVOT INCLUDE NULLS (
        value FOR measure IN (COLUMNS(* EXCLUDE (reading_id, region_id, observed_at, received_at)))
    )
)
SELECT strftime(observed_at, '%Y-%m-%d') AS observed_day, measure, count(finite) AS n_finite,
       count(*) - count(finite) AS n_unusable, avg(finite) AS mean_value, stddev_pop(finite) AS deviation,
       min(finite) AS min_value, max(finite) AS max_value
FROM cells
GROUP BY observed_day, measure
