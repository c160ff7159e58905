-- The correlation of every pair of pixel positions, over the pictures that have a grey level at both.
WITH cells AS (
    SELECT image_id, place, pixels[place + 1] AS shade
    FROM garment_images, range(784) AS places(place)
    WHERE pixels[place + 1] BETWEEN 0 AND 255
), pairs AS (
    SELECT a.place AS position_a, b.place AS position_b, count(*) AS n_rows,
           CASE WHEN min(a.shade) < max(a.shade) AND min(b.shade) < max(b.shade)
                THEN corr(a.shade, b.shade) END AS ratio
    FROM cells a JOIN cells b ON a.image_id = b.image_id AND a.place <= b.place
    GROUP BY ALL
), grid AS (
    SELECT position_a::INT AS position_a, position_b::INT AS position_b
    FROM range(784) AS a(position_a), range(784) AS b(position_b)
    WHERE position_a <= position_b
)
SELECT grid.position_a, grid.position_b, coalesce(n_rows, 0) AS n_rows,
       CASE WHEN abs(ratio) < 1e-9 THEN 0 ELSE ratio END AS correlation
FROM grid LEFT JOIN pairs USING (position_a, position_b)
