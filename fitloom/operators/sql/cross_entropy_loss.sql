-- Mean cross-entropy and accuracy of the nearest-mean model per picture set and class.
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
), outcomes AS (
    SELECT image_set, class_id, ln(sum(exp(score))) - max(score) FILTER (scored_class = class_id) AS loss,
           first(scored_class ORDER BY score DESC, scored_class) = class_id AS is_right
    FROM scores JOIN garment_labels USING (image_id)
    GROUP BY image_id, image_set, class_id
)
SELECT image_set, class_id, count(*) AS n_images, if(avg(loss) < 1e-6, 0, avg(loss)) AS mean_loss,
       avg(is_right::INT) AS accuracy
FROM outcomes
WHERE loss IS NOT NULL
GROUP BY image_set, class_id
