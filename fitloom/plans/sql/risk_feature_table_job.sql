-- The complete screenings with every feature encoded and scaled to the range 0 to 1.
WITH cells AS (
    FROM (SELECT screening_id, score_text AS band, COLUMNS(* EXCLUDE screening_id)::VARCHAR FROM risk_screenings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (screening_id, band))))
), dense AS (
    FROM cells QUALIFY 10 * count(value) OVER (PARTITION BY column_name) >= 9 * count(*) OVER (PARTITION BY column_name)
), complete AS (
    SELECT *, (band = 'High')::INT AS label, if(
        regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'),
        try_strptime(value[1:10], '%Y-%m-%d'),
        NULL
    ) AS parsed
    FROM dense
    WHERE band IN ('Low', 'Medium', 'High')
    QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY screening_id)
), candidates AS (
    SELECT *, bool_and(parsed IS NOT NULL) OVER (PARTITION BY column_name) AS is_date,
           sum(label) OVER category / count(*) OVER category AS mean_label
    FROM complete JOIN (DESCRIBE risk_screenings) USING (column_name)
    WHERE column_name NOT IN (
        'full_name', 'first_name', 'last_name', 'c_case_number', 'type_of_assessment', 'v_type_of_assessment',
        'score_text', 'v_score_text', 'age_cat', 'is_recid', 'decile_score_1', 'v_decile_score'
    )
    WINDOW category AS (PARTITION BY column_name, value)
), codes AS (
    SELECT column_name, value, rank() OVER (PARTITION BY column_name ORDER BY mean_label) AS code
    FROM (SELECT DISTINCT column_name, value, mean_label FROM candidates WHERE column_type = 'VARCHAR')
), encoded (screening_id, label, feature, x) AS (
    SELECT screening_id, label, column_name, coalesce(code, try_cast(value AS DOUBLE))
    FROM candidates LEFT JOIN codes USING (column_name, value)
    WHERE NOT is_date
    UNION ALL SELECT screening_id, label, column_name || '_month', month(parsed) FROM candidates WHERE is_date
    UNION ALL SELECT screening_id, label, column_name || '_day', day(parsed) FROM candidates WHERE is_date
)
SELECT screening_id, feature,
       coalesce((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0), 0) AS scaled_value, label
FROM encoded
WINDOW w AS (PARTITION BY feature)
