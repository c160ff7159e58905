-- Every tumour case as a label and a feature vector that ends in a bias term.
SELECT case_id, CASE diagnosis WHEN 'B' THEN -1 WHEN 'M' THEN 1 END AS label, features,
       label IS NOT NULL AND list_count(features) = 31 AS is_complete
FROM (
    SELECT case_id, diagnosis,
           list_transform([*COLUMNS('_(mean|se|worst)$')], lambda x: if(isfinite(x), x, NULL)) || [1.0] AS features
    FROM tumour_cases
)
