-- Each measure's range from 48 to 24 hours before every flare that has readings then.
WITH cells AS (
    SELECT region_id, observed_at, unnest(range(18)) AS place,
           unnest([*COLUMNS(* EXCLUDE (reading_id, region_id, observed_at, received_at))]) AS value
    FROM region_readings
), ranges AS (
    SELECT flare_id, region_id, place,
           max(value) FILTER (isfinite(value)) - min(value) FILTER (isfinite(value)) AS value_range
    FROM flare_events JOIN cells USING (region_id)
    WHERE observed_at BETWEEN peak_time - INTERVAL 48 HOURS AND peak_time - INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT flare_id, region_id, list(value_range ORDER BY place) AS maxmin
FROM ranges
GROUP BY flare_id, region_id
