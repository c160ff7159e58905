-- Every sound picture's class under the nearest-mean model, with the winning score.
WITH pictures AS (
    SELECT image_id, image_set, list_transform(pixels, lambda p: p / 255) AS x
    FROM garment_images
    WHERE len(pixels) = 784 AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = 784
), cells AS (
    SELECT class_id, unnest(range(784)) AS place, unnest(x) AS value
    FROM pictures JOIN garment_labels USING (image_id)
    WHERE image_set = 'train' AND class_id BETWEEN 0 AND 9
), means AS (
    SELECT class_id AS scored_class, list(mean ORDER BY place) AS m
    FROM (SELECT class_id, place, avg(value) AS mean FROM cells GROUP BY ALL)
    GROUP BY class_id
), scores AS (
    SELECT image_id, image_set, scored_class, list_dot_product(x, m) - list_dot_product(m, m) / 2 AS score
    FROM pictures, means
)
SELECT image_id, image_set, first(scored_class ORDER BY score DESC, scored_class) AS predicted_class,
       max(score) AS top_score
FROM pictures LEFT JOIN scores USING (image_id, image_set)
GROUP BY image_id, image_set
