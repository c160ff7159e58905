-- Weights under which both classes of a period count equally.
SELECT sample_id, dataset, (sample_class = 'pos')::INT AS label,
       count(*) OVER (PARTITION BY dataset)
           / (count(DISTINCT label) OVER (PARTITION BY dataset) * count(*) OVER (PARTITION BY dataset, label)) AS weight
FROM flare_samples
