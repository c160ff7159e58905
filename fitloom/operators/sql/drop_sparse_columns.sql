-- Nulls per screening column, and the rows that are complete once the sparse columns are gone.
WITH cells AS (
    FROM (SELECT screening_id AS row_id, COLUMNS(*) IS NULL FROM risk_screenings)
    UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
), verdicts AS (
    SELECT column_name, count(row_id) AS n_rows, count(*) FILTER (is_missing) AS n_missing,
           10 * n_missing > n_rows AS dropped
    FROM (DESCRIBE risk_screenings) LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT *, n_rows - (
    SELECT count(DISTINCT row_id) FROM cells JOIN verdicts USING (column_name) WHERE is_missing AND NOT dropped
) AS n_complete
FROM verdicts
