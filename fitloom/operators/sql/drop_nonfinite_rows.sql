-- What is wrong with each flare sample, and whether it is kept.
SELECT sample_id, dataset,
       len(list_filter(flatten([main_timechange, historical, maxmin]), lambda x: x IS NULL OR NOT isfinite(x)))::INT
           AS n_bad,
       [len(main_timechange), len(historical), len(maxmin)] IS DISTINCT FROM [90, 1, 18] AS wrong_shape,
       n_bad = 0 AND NOT wrong_shape AS kept
FROM flare_samples
