-- All well-shaped flare samples, scaled by the bounds of the period 2010-15.
WITH cells AS (
    SELECT sample_id, dataset, unnest(range(109)) AS place,
           unnest(list_transform(main_timechange || historical || maxmin, lambda x: if(isfinite(x), x, NULL))) AS value
    FROM flare_samples
    WHERE len(main_timechange) = 90 AND len(historical) = 1 AND len(maxmin) = 18
), bounds AS (
    SELECT place, min(value) AS low, max(value) AS high FROM cells WHERE dataset = '2010-15' GROUP BY place
)
SELECT sample_id, dataset,
       list(if(low = high AND value IS NOT NULL, 0, (value - low) / nullif(high - low, 0)) ORDER BY place) AS features,
       (count(*) FILTER (value < low OR value > high))::INT AS n_outside
FROM cells LEFT JOIN bounds USING (place)
GROUP BY sample_id, dataset
