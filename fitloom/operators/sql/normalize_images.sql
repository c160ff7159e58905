-- Every sound picture stretched to the range 0 to 1.
SELECT * EXCLUDE pixels,
       list_transform(pixels, lambda p: ((p - darkest) / greatest(brightest - darkest, 1))::FLOAT) AS scaled_pixels
FROM (
    SELECT image_id, list_min(pixels)::INT AS darkest, list_max(pixels)::INT AS brightest, pixels
    FROM garment_images
    WHERE len(pixels) = 784 AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = 784
)
