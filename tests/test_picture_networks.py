"""End-to-end tests for neural networks on images of any size, from synthetic IDX files to predictions."""

import numpy as np
import pandas as pd
import pytest
from fitloom.plans.picture_networks import idx_network_by_size_job
from tests.support import read_table, to_sorted_pandas
from tests.test_sources import to_idx_bytes

IMAGE_KEY = ["folder_id", "image_set", "row_no"]


def make_idx_file_pair(folder_id, image_set, images, labels):
    contents = {
        f"{image_set}_images": to_idx_bytes(2051, images),
        f"{image_set}_labels": to_idx_bytes(2049, labels),
    }
    return [
        {"folder_id": folder_id, "file_name": name, "content": content}
        for name, content in contents.items()
    ]


def make_striped_images(seed, count, height, width):
    """Return noise images and their labels. Each image has one bright row whose index determines its class."""
    images = np.random.default_rng(seed).integers(0, 60, (count, height, width))
    stripe_rows = np.arange(count) % 3
    images[np.arange(count), stripe_rows] += 190
    return images, np.array([200, 3, 41])[stripe_rows]


@pytest.mark.parametrize("step", [1, 2])
def test_reaches_target_accuracy_with_5000_images_at_full_and_half_width(
    spark, large_dir, make_tables, step
):
    garments = (
        read_table(large_dir, "garment_images")
        .merge(read_table(large_dir, "garment_labels"))
        .dropna()
    )
    garments = garments[garments.pixels.map(len) == 784][:6000]
    images = np.stack(garments.pixels).reshape(-1, 28, 28)[:, :, ::step]
    labels = garments.class_id.to_numpy()
    files = [
        *make_idx_file_pair(1, "train", images[:5000], labels[:5000]),
        *make_idx_file_pair(1, "test", images[5000:], labels[5000:]),
    ]
    predictions = to_sorted_pandas(
        idx_network_by_size_job(spark, make_tables(array_files=files)).where(
            "image_set = 'test'"
        )
    )
    assert (
        len(predictions) == 1000
        and (predictions.predicted_class == predictions.class_id).mean() > 0.85
    )
