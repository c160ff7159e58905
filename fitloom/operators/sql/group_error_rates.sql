-- Error rates of the High band for every race, sex and age group.
SELECT attribute, group_value,
       count(*) FILTER (is_recid = 1 AND score_text = 'High') AS tp,
       count(*) FILTER (is_recid = 0 AND score_text = 'High') AS fp,
       count(*) FILTER (is_recid = 1 AND score_text <> 'High') AS fn,
       count(*) FILTER (is_recid = 0 AND score_text <> 'High') AS tn,
       tp / greatest(tp + fn, 1) AS tpr, fp / greatest(fp + tn, 1) AS fpr
FROM risk_screenings UNPIVOT (group_value FOR attribute IN (race, sex, age_cat))
WHERE is_recid IN (0, 1) AND score_text IN ('Low', 'Medium', 'High')
GROUP BY attribute, group_value
