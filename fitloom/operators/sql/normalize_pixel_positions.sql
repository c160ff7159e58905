-- Every sound picture, with each pixel position scaled to the range 0 to 1 across its set.
WITH cells AS (
    SELECT image_id, image_set, unnest(range(784)) AS place, unnest(pixels) AS pixel
    FROM garment_images
    WHERE len(pixels) = 784 AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = 784
), bounds AS (
    SELECT image_set, place, min(pixel) AS low, max(pixel) AS high FROM cells GROUP BY image_set, place
)
SELECT image_id, image_set, list(((pixel - low) / greatest(high - low, 1))::FLOAT ORDER BY place) AS scaled_pixels
FROM cells JOIN bounds USING (image_set, place)
GROUP BY image_id, image_set
