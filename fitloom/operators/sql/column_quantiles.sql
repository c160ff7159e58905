-- Exact, linearly interpolated quartiles of every reading measure.
WITH cells AS (
    FROM region_readings
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (reading_id, region_id, observed_at, received_at))))
    WHERE isfinite(value)
)
SELECT column_name AS measure, count(value) AS n_finite,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75
FROM (DESCRIBE region_readings) LEFT JOIN cells USING (column_name)
WHERE column_type = 'DOUBLE'
GROUP BY column_name
