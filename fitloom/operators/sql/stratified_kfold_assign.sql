-- Five consecutive folds within each period and class.
SELECT seq, sample_id, dataset, (sample_class = 'pos')::INT AS label,
       (ntile(5) OVER (PARTITION BY dataset, label ORDER BY seq) - 1)::INT AS fold
FROM flare_order JOIN flare_samples USING (sample_id)
