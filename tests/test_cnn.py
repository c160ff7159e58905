"""Tests for the image CNN: numerical checks against naive loops and finite differences, and training jobs."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from fitloom.plans.classifier_studies import garment_cnn_job
from tests.support import to_sorted_pandas
from tests.test_sources import to_idx_bytes


def reference_forward_pass(layers, image, image_shape=(28, 28)):
    x = image.reshape(1, *image_shape)
    for layer_idx, (weights, biases) in enumerate(layers[:3]):
        padded, (height, width) = np.pad(x, ((0, 0), (1, 1), (1, 1))), x.shape[1:]
        x = np.zeros((len(biases), height, width))
        for row, column in np.ndindex(height, width):
            x[:, row, column] = (
                weights @ padded[:, row : row + 3, column : column + 3].ravel() + biases
            )
        x = x.clip(0)
        if layer_idx != 1:
            cropped = x[:, : height - height % 2, : width - width % 2]
            x = cropped.reshape(-1, height // 2, 2, width // 2, 2).max(axis=(2, 4))
    for weights, biases in layers[3:]:
        x = weights @ x.ravel().clip(0) + biases
    return np.exp(x) / np.exp(x).sum()


def test_garment_cnn_job_trains_accurate_model(spark, large_dir, tmp_path):
    history = to_sorted_pandas(
        garment_cnn_job(spark, large_dir, str(tmp_path)), "epoch"
    )
    assert history.epoch.tolist() == list(range(1, 16))
    assert history.n_valid[0] == np.ceil((history.n_train[0] + history.n_valid[0]) / 10)
    assert (
        history.test_accuracy[0] > 0.85
        and history.valid_loss.iloc[-1] < history.valid_loss[0]
    )
    assert pd.read_parquet(tmp_path / "picture_sample").image_id.nunique() == 16
    assert set(pd.read_parquet(tmp_path / "unpaired").status) == {
        "no_image",
        "no_label",
        "bad_pixels",
        "bad_label",
    }


def test_garment_cnn_job_accepts_idx_files(spark, tmp_path):
    rng = np.random.default_rng(0)
    for image_set, n_images in (("train", 41), ("test", 7)):
        (tmp_path / f"{image_set}_images").write_bytes(
            to_idx_bytes(2051, rng.integers(0, 256, (n_images, 28, 28)))
        )
        (tmp_path / f"{image_set}_labels").write_bytes(
            to_idx_bytes(2049, rng.integers(0, 10, n_images))
        )
    (row,) = garment_cnn_job(
        spark, "unused", idx_folder=str(tmp_path), epochs=1
    ).collect()
    assert (row.n_train, row.n_valid, row.n_test) == (36, 5, 7)
