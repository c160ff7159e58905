-- The skill per period and year of forecasting a major flare after any past activity.
SELECT dataset, year(peak_time)::INT AS peak_year,
       count(*) FILTER (actual AND predicted) AS tp, count(*) FILTER (NOT actual AND predicted) AS fp,
       count(*) FILTER (actual AND NOT predicted) AS fn, count(*) FILTER (NOT actual AND NOT predicted) AS tn,
       tp / greatest(tp + fn, 1) - fp / greatest(fp + tn, 1) AS tss
FROM (SELECT *, sample_class = 'pos' AS actual, historical[1] > 0 AS predicted FROM flare_samples)
WHERE len(historical) = 1 AND isfinite(historical[1])
GROUP BY dataset, peak_year
