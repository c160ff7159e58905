-- Counts in 30 equal-width bins for every specimen measure and rings.
WITH cells AS (
    FROM (FROM abalones WHERE isfinite(COLUMNS(* EXCLUDE specimen_id)::DOUBLE))
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE specimen_id)))
), ranges AS (
    SELECT column_name, if(min(value) = max(value), 0.5, 0) AS padding,
           min(value) - padding AS low, max(value) + padding AS high
    FROM cells
    GROUP BY column_name
), counts AS (
    SELECT column_name, least(floor(30 * (value - low) / (high - low) + 1e-9), 29)::INT AS bin_no, count(*) AS n_rows
    FROM cells JOIN ranges USING (column_name)
    GROUP BY ALL
)
SELECT column_name, bin_no, low + bin_no * (high - low) / 30 AS lower_edge,
       low + (bin_no + 1) * (high - low) / 30 AS upper_edge, coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (column_name, bin_no)
