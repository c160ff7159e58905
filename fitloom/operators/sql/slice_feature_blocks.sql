-- The input vector of every complete flare sample under each subset of its four feature blocks.
WITH subsets AS (
    SELECT list_filter([1, 2, 3, 4], lambda block: (mask >> (block - 1)) & 1 = 1) AS members,
           row_number() OVER (ORDER BY len(members), members)::INT AS subset_no
    FROM range(1, 16) masks(mask)
), samples AS (
    SELECT sample_id, [main_timechange[1:18], main_timechange[19:90], historical, maxmin] AS blocks
    FROM flare_samples
    WHERE len(main_timechange) = 90 AND len(historical) = 1 AND len(maxmin) = 18
        AND len(list_filter(main_timechange || historical || maxmin, lambda x: isfinite(x))) = 109
)
SELECT sample_id, subset_no,
       array_to_string(list_select(['FS-I', 'FS-II', 'FS-III', 'FS-IV'], members), ', ') AS feature_set,
       flatten(list_select(blocks, members)) AS features
FROM samples, subsets
