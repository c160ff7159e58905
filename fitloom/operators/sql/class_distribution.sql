-- The size and share of every class in the labeled tables, with the smallest marked.
WITH members (population, class_value) AS (
    SELECT 'flare_samples/' || dataset, sample_class FROM flare_samples
    UNION ALL SELECT 'tumour_cases', diagnosis FROM tumour_cases
    UNION ALL SELECT 'garment_labels', class_id::VARCHAR FROM garment_labels
    UNION ALL SELECT 'risk_screenings', race FROM risk_screenings
)
SELECT population, class_value, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY population) AS share,
       row_number() OVER (PARTITION BY population ORDER BY count(*), class_value) = 1 AS is_smallest
FROM members
WHERE class_value IS NOT NULL
GROUP BY population, class_value
