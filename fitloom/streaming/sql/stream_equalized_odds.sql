-- Per month, each race's error rates under the High band and its gaps from the average.
WITH rates AS (
    SELECT screening_date[1:7] AS screening_month, race, count(*) AS n_rows,
           coalesce(avg((score_text = 'High')::INT) FILTER (is_recid = 1), 0) AS tpr,
           coalesce(avg((score_text = 'High')::INT) FILTER (is_recid = 0), 0) AS fpr
    FROM risk_screenings
    WHERE race IS NOT NULL AND is_recid IN (0, 1) AND score_text IN ('Low', 'Medium', 'High')
        AND regexp_full_match(screening_date, '\d{4}-\d\d-\d\d') AND try_cast(screening_date AS DATE) IS NOT NULL
    GROUP BY screening_month, race
)
SELECT * REPLACE (if(tpr_gap < 1e-9, 0, tpr_gap) AS tpr_gap, if(fpr_gap < 1e-9, 0, fpr_gap) AS fpr_gap)
FROM (
    SELECT *, abs(tpr - avg(tpr) OVER w) AS tpr_gap, abs(fpr - avg(fpr) OVER w) AS fpr_gap
    FROM rates
    WINDOW w AS (PARTITION BY screening_month)
)
