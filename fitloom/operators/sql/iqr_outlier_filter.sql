-- The fully measured specimens inside the interquartile fences of rings and every measure but diameter.
WITH measured AS (
    SELECT * EXCLUDE diameter FROM abalones WHERE isfinite(COLUMNS(* EXCLUDE specimen_id)::DOUBLE)
), cells AS (
    FROM measured UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE specimen_id)))
), fences AS (
    SELECT name, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75 FROM cells GROUP BY name
)
FROM measured
WHERE specimen_id NOT IN (
    SELECT specimen_id
    FROM cells JOIN fences USING (name)
    WHERE value < q25 - 1.5 * (q75 - q25) - 1e-9 OR value > q75 + 1.5 * (q75 - q25) + 1e-9
)
