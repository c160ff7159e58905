-- Each period's complete samples, min-max scaled and laid out as the order table names them.
WITH cells AS (
    SELECT sample_id, dataset, peak_time, (sample_class = 'pos')::INT AS label, unnest(range(109)) AS place,
           unnest(main_timechange || historical || maxmin) AS value
    FROM flare_samples
    WHERE len(main_timechange) = 90 AND len(historical) = 1 AND len(maxmin) = 18
        AND len(list_filter(main_timechange || historical || maxmin, lambda x: isfinite(x))) = 109
), scaled AS (
    SELECT *, coalesce((value - min(value) OVER w) / nullif(max(value) OVER w - min(value) OVER w, 0), 0) AS x
    FROM cells
    WINDOW w AS (PARTITION BY dataset, place)
), samples AS (
    SELECT sample_id, dataset, label, list(x ORDER BY place) AS features FROM scaled GROUP BY ALL
)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY seq) - 1 AS pos, sample_id, label, features
FROM flare_order JOIN samples USING (sample_id)
