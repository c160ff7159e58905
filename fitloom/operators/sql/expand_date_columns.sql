-- Month and day of every screening column that holds nothing but dates.
WITH cells AS (
    SELECT *, if(
        regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'),
        try_strptime(value[1:10], '%Y-%m-%d'),
        NULL
    ) AS parsed
    FROM (SELECT screening_id, COLUMNS(* EXCLUDE screening_id)::VARCHAR FROM risk_screenings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE screening_id)))
)
SELECT screening_id, column_name, month(parsed)::INT AS month_no, day(parsed)::INT AS day_no
FROM cells
WHERE column_name IN (
    SELECT column_name FROM cells GROUP BY column_name HAVING count(value) > 0 AND count(parsed) = count(value)
)
