-- The last fifth of each period's ordered samples is the test set.
SELECT seq, sample_id, dataset, row_number() OVER (PARTITION BY dataset ORDER BY seq) - 1 AS pos,
       if(pos < count(*) OVER (PARTITION BY dataset) * 4 // 5, 'train', 'test') AS split_name
FROM flare_order JOIN flare_samples USING (sample_id)
