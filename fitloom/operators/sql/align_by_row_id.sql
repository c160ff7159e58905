-- Every picture or label id, with its class name and the first thing wrong with it.
SELECT image_id, image_set, class_id,
       ['T-Shirt', 'Trouser', 'Pullover', 'Dress', 'Coat', 'Sandal', 'Shirt', 'Sneaker', 'Bag', 'Ankle Boot']
           [if(class_id BETWEEN 0 AND 9, class_id + 1, NULL)] AS class_name,
       len(pixels)::INT AS n_pixels,
       CASE
           WHEN image_set IS NULL THEN 'no_image'
           WHEN class_id IS NULL THEN 'no_label'
           WHEN (len(pixels) = 784 AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = 784) IS NOT TRUE
               THEN 'bad_pixels'
           WHEN class_name IS NULL THEN 'bad_label'
           ELSE 'ok'
       END AS status
FROM garment_images FULL JOIN garment_labels USING (image_id)
