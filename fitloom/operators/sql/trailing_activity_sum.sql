-- The number and summed activity of a region's flares from 48 to 24 hours before each flare.
WITH flares AS (SELECT DISTINCT * FROM flare_events)
SELECT f.flare_id, f.region_id, count(e.flare_id) AS n_earlier,
       coalesce(sum(e.activity_score) FILTER (isfinite(e.activity_score)), 0) AS activity_sum
FROM flares f LEFT JOIN flares e ON e.region_id = f.region_id
    AND e.peak_time BETWEEN f.peak_time - INTERVAL 48 HOURS AND f.peak_time - INTERVAL 24 HOURS
GROUP BY f.flare_id, f.region_id
