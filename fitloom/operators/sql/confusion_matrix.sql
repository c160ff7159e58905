-- Reoffending against the High band of both risk ratings, empty cells included.
SELECT rating, actual, predicted, (
    SELECT count(*)
    FROM risk_screenings
    WHERE is_recid = actual AND list_contains(
        if(predicted = 1, ['High'], ['Low', 'Medium']), if(rating = 'general', score_text, v_score_text)
    )
) AS n_rows
FROM unnest(['general', 'violent']) ratings(rating), unnest([0, 1]) truths(actual), unnest([0, 1]) guesses(predicted)
