-- Each measure a day before every flare, and its changes since 48, 42, 36 and 30 hours before.
WITH cells AS (
    SELECT region_id, observed_at, measure, arg_max(value, reading_id) AS value
    FROM region_readings
    UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (reading_id, region_id, observed_at, received_at))))
    WHERE isfinite(value)
    GROUP BY ALL
), lookups AS (
    SELECT DISTINCT flare_id, region_id, column_name AS measure, lag, peak_time - to_hours(lag) AS time
    FROM flare_events, (DESCRIBE region_readings), unnest([24, 30, 36, 42, 48]) lags(lag)
    WHERE column_type = 'DOUBLE'
)
SELECT flare_id, l.measure, max(value) FILTER (lag = 24) AS value_24h,
       value_24h - max(value) FILTER (lag = 48) AS change_48h, value_24h - max(value) FILTER (lag = 42) AS change_42h,
       value_24h - max(value) FILTER (lag = 36) AS change_36h, value_24h - max(value) FILTER (lag = 30) AS change_30h
FROM lookups l ASOF LEFT JOIN cells c ON l.region_id = c.region_id AND l.measure = c.measure AND time >= observed_at
GROUP BY flare_id, l.measure
