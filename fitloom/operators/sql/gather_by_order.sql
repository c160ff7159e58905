-- Each period's samples as the order table names them.
SELECT row_number() OVER (PARTITION BY dataset ORDER BY seq) - 1 AS pos, flare_samples.*
FROM flare_order JOIN flare_samples USING (sample_id)
