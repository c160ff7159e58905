-- Accuracy, precision and recall of the risk decile at every cut-off.
WITH outcomes AS (
    SELECT cut_off::INT AS cut_off, is_recid, (decile_score >= cut_off)::INT AS predicted
    FROM range(1, 12) cut_offs(cut_off)
    LEFT JOIN risk_screenings ON is_recid IN (0, 1) AND decile_score BETWEEN 1 AND 10
)
SELECT cut_off, count(is_recid) AS n_rows, count(*) FILTER (predicted = 1) AS n_predicted,
       coalesce(avg((predicted = is_recid)::INT), 0) AS accuracy,
       coalesce(avg(is_recid) FILTER (predicted = 1), 0) AS pos_precision,
       coalesce(avg(predicted) FILTER (is_recid = 1), 0) AS pos_recall
FROM outcomes
GROUP BY cut_off
