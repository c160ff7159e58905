-- The number and range of each measure's values from 48 to 24 hours before every flare.
WITH cells AS (
    FROM (SELECT DISTINCT * FROM region_readings)
    UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (reading_id, region_id, observed_at, received_at))))
    WHERE isfinite(value)
), windows AS (
    SELECT DISTINCT flare_id, region_id, peak_time, column_name AS measure
    FROM flare_events, (DESCRIBE region_readings)
    WHERE column_type = 'DOUBLE'
)
SELECT flare_id, w.measure, count(value) AS n_values, max(value) - min(value) AS value_range
FROM windows w LEFT JOIN cells c ON w.region_id = c.region_id AND w.measure = c.measure
    AND observed_at BETWEEN peak_time - INTERVAL 48 HOURS AND peak_time - INTERVAL 24 HOURS
GROUP BY flare_id, w.measure
