-- Pearson correlation of every pair of tumour features, over the cases where both are finite.
WITH features AS (
    SELECT column_name AS name FROM (DESCRIBE tumour_cases) WHERE regexp_matches(column_name, '_(mean|se|worst)$')
), cells AS (
    SELECT case_id, name, value
    FROM tumour_cases UNPIVOT (value FOR name IN (COLUMNS('_(mean|se|worst)$')))
    WHERE isfinite(value)
), pairs AS (
    SELECT a.name AS feature_a, b.name AS feature_b, count(*) AS n_rows,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b USING (case_id)
    GROUP BY a.name, b.name
)
SELECT feature_a, feature_b, coalesce(n_rows, 0) AS n_rows, correlation
FROM (SELECT a.name AS feature_a, b.name AS feature_b FROM features a, features b)
LEFT JOIN pairs USING (feature_a, feature_b)
