-- Missing counts, mean, deviation and extremes of every reading measure.
WITH measures AS (
    SELECT * EXCLUDE (reading_id, region_id, observed_at, received_at) FROM region_readings
), cells AS (
    SELECT *, 1 AS cell, if(isfinite(value), value, NULL) AS finite
    FROM measures UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name AS measure, count(finite) AS n_finite,
       count(cell) FILTER (value IS NULL OR isnan(value)) AS n_missing, count(*) FILTER (isinf(value)) AS n_infinite,
       avg(finite) AS mean_value, stddev_pop(finite) AS deviation, min(finite) AS min_value, max(finite) AS max_value
FROM (DESCRIBE region_readings) LEFT JOIN cells USING (column_name)
WHERE column_type = 'DOUBLE'
GROUP BY column_name
