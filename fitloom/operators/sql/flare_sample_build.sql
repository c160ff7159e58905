-- A labeled sample with all four feature blocks for every flare that has them.
WITH flares AS (
    SELECT DISTINCT * REPLACE (upper(trim(magnitude, ' ')) AS magnitude) FROM flare_events
), cells AS (
    SELECT region_id, observed_at, place, arg_max(value, reading_id) AS latest, min(value) AS low, max(value) AS high
    FROM (
        SELECT reading_id, region_id, observed_at, unnest(range(18)) AS place,
               unnest([*COLUMNS(* EXCLUDE (reading_id, region_id, observed_at, received_at))]) AS value
        FROM region_readings
    )
    WHERE isfinite(value)
    GROUP BY ALL
), lookups AS (
    SELECT flare_id, region_id, place, lag, peak_time - to_hours(lag) AS time
    FROM flares, range(18) places(place), unnest([24, 30, 36, 42, 48]) lags(lag)
), histories AS (
    SELECT flare_id, l.place, list(latest ORDER BY lag DESC) AS history
    FROM lookups l ASOF JOIN cells c ON l.region_id = c.region_id AND l.place = c.place AND time >= observed_at
    GROUP BY ALL
    HAVING count(*) = 5
), ranges AS (
    SELECT flare_id, place, max(high) - min(low) AS value_range
    FROM flares JOIN cells USING (region_id)
    WHERE observed_at BETWEEN peak_time - INTERVAL 48 HOURS AND peak_time - INTERVAL 24 HOURS
    GROUP BY ALL
), blocks AS (
    SELECT flare_id, list(history[5] ORDER BY place)
               || flatten(list(list_transform(history[1:4], lambda x: history[5] - x) ORDER BY place))
               AS main_timechange,
           list(value_range ORDER BY place) AS maxmin
    FROM histories JOIN ranges USING (flare_id, place)
    GROUP BY flare_id
    HAVING count(*) = 18
)
SELECT flare_id, region_id,
       (magnitude[1] = 'X' OR (magnitude[1] = 'M' AND try_cast(magnitude[2:] AS DOUBLE) > 1))::INT AS label,
       main_timechange,
       [(
           SELECT coalesce(sum(e.activity_score), 0)
           FROM flares e
           WHERE e.region_id = f.region_id AND isfinite(e.activity_score)
               AND e.peak_time BETWEEN f.peak_time - INTERVAL 48 HOURS AND f.peak_time - INTERVAL 24 HOURS
       )] AS historical,
       maxmin
FROM flares f JOIN blocks USING (flare_id)
WHERE regexp_full_match(magnitude, '[ABCMX]\d+(\.\d+)?')
