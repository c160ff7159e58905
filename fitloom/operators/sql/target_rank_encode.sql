-- Each screening category's rank by the share of High bands among its rows.
SELECT feature, category, count(*) AS n_rows, count(*) FILTER (score_text = 'High') / count(*) AS mean_label,
       rank() OVER (PARTITION BY feature ORDER BY mean_label) AS code
FROM risk_screenings
UNPIVOT (category FOR feature IN (sex, age_cat, race, c_charge_degree, c_charge_desc, r_charge_degree))
WHERE score_text IN ('Low', 'Medium', 'High')
GROUP BY feature, category
