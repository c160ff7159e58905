-- Distinct values per screening column, and whether that makes it a constant or an identifier.
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM risk_screenings) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(value) AS n_present, count(DISTINCT value) AS n_distinct,
       CASE WHEN n_distinct <= 1 THEN 'constant' WHEN 10 * n_distinct > 9 * n_present THEN 'identifier' ELSE 'keep' END
           AS verdict
FROM (DESCRIBE risk_screenings) LEFT JOIN cells USING (column_name)
GROUP BY column_name
