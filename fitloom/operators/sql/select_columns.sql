-- The numeric screening columns whose names mention no part of a date.
SELECT screening_id, age, juv_fel_count, decile_score, priors_count, is_recid, num_r_cases, v_decile_score,
       decile_score_1
FROM risk_screenings
