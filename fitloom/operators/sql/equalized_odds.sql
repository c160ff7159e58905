-- Each race's gaps from the average error rates of the High band, and the largest gaps.
WITH rates AS (
    SELECT race, count(*) AS n_rows,
           coalesce(avg((score_text = 'High')::INT) FILTER (is_recid = 1), 0) AS tpr,
           coalesce(avg((score_text = 'High')::INT) FILTER (is_recid = 0), 0) AS fpr
    FROM risk_screenings
    WHERE race IS NOT NULL AND is_recid IN (0, 1) AND score_text IN ('Low', 'Medium', 'High')
    GROUP BY race
), gaps AS (
    SELECT * REPLACE (if(tpr_gap < 1e-9, 0, tpr_gap) AS tpr_gap, if(fpr_gap < 1e-9, 0, fpr_gap) AS fpr_gap)
    FROM (SELECT *, abs(tpr - avg(tpr) OVER ()) AS tpr_gap, abs(fpr - avg(fpr) OVER ()) AS fpr_gap FROM rates)
)
SELECT *, max(tpr_gap) OVER () AS max_tpr_gap, max(fpr_gap) OVER () AS max_fpr_gap
FROM gaps
