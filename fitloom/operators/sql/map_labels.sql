-- The stored labels of the three classification tables as numbers and names.
SELECT 'tumour_cases' AS source, case_id AS row_id, diagnosis AS stored_value,
       CASE diagnosis WHEN 'B' THEN -1 WHEN 'M' THEN 1 END AS label,
       CASE diagnosis WHEN 'B' THEN 'benign' WHEN 'M' THEN 'malignant' END AS label_name
FROM tumour_cases
UNION ALL
SELECT 'risk_screenings', screening_id, score_text,
       CASE WHEN score_text = 'High' THEN 1 WHEN score_text IN ('Low', 'Medium') THEN 0 END,
       CASE WHEN score_text = 'High' THEN 'high' WHEN score_text IN ('Low', 'Medium') THEN 'not high' END
FROM risk_screenings
UNION ALL
SELECT 'garment_labels', image_id, class_id::VARCHAR, if(class_id BETWEEN 0 AND 9, class_id, NULL) AS known,
       ['T-Shirt', 'Trouser', 'Pullover', 'Dress', 'Coat', 'Sandal', 'Shirt', 'Sneaker', 'Bag', 'Ankle Boot'][known + 1]
FROM garment_labels
