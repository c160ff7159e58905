-- The quadratic design of the fully measured specimens, without cross terms.
SELECT specimen_id, rings, [1.0] || measures || list_transform(measures, lambda x: x * x) AS features
FROM (
    SELECT *, [shell_length, height, whole_weight, shucked_weight, viscera_weight, shell_weight] AS measures
    FROM abalones
    WHERE isfinite(COLUMNS(* EXCLUDE specimen_id)::DOUBLE)
)
