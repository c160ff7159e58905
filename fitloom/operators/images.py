"""Jobs that join garment images to labels, normalize and augment them, and run a linear baseline classifier.

Spark interprets array lambdas element by element, so arithmetic on all 784 pixels is done in Arrow batches, which
is several times faster. Filters, joins and aggregates stay in the JVM.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.linalg import sum_over_partitions, to_list_array, to_matrix
from fitloom.functions.rules import is_valid_image
from fitloom.operators.features import apply_minmax, fit_minmax
from fitloom.storage import ensure_checkpoint_dir, new_run_dir
from fitloom.tables import GARMENT_NAMES, IMAGE_SIDE_LENGTH

N_CLASSES = len(GARMENT_NAMES)


def validate_image_label_pairs(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Full outer join images and labels, adding ``class_name`` and a ``status``: ``ok`` or the first failed check."""
    status = (
        F.when(F.col("image_set").isNull(), "no_image")
        .when(F.col("class_id").isNull(), "no_label")
        .when(~F.col("is_sound"), "bad_pixels")
        .when(F.col("class_name").isNull(), "bad_label")
        .otherwise("ok")
    )
    # Validate pixels before the join, so queries that do not select them can prune the column before the shuffle.
    return (
        images.withColumns(
            {"n_pixels": F.array_size("pixels"), "is_sound": is_valid_image()}
        )
        .join(labels, "image_id", "full")
        .withColumn("class_name", F.get(F.lit(GARMENT_NAMES), "class_id"))
        .withColumn("status", status)
        .drop("is_sound")
    )


def align_by_row_id(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join images to their labels on ``image_id`` rather than relying on row order.

    Writes the valid pairs to ``labeled_pictures`` and returns ``pairing``, the validation status of every id.
    """
    output_dir = output_dir or new_run_dir(spark, "align_by_row_id")
    images = spark.read.parquet(f"{data_dir}/garment_images.parquet")
    labels = spark.read.parquet(f"{data_dir}/garment_labels.parquet")

    pairs = validate_image_label_pairs(images, labels)
    columns = ["image_id", "image_set", "class_id", "class_name"]

    pairs.where(F.col("status") == "ok").select(*columns, "pixels").write.parquet(
        f"{output_dir}/labeled_pictures"
    )
    pairs.select(*columns, "n_pixels", "status").write.parquet(f"{output_dir}/pairing")
    return spark.read.parquet(f"{output_dir}/pairing")


def stretch_contrast(pixels: pa.Array, dtype: type = np.float32) -> np.ndarray:
    """Min-max scale each image to [0, 1] by its own pixel range. Constant images map to zeros. Runs on executors."""
    pixel_matrix = to_matrix(pixels).astype(dtype)
    pixel_matrix -= pixel_matrix.min(axis=1, keepdims=True)
    return pixel_matrix / np.maximum(pixel_matrix.max(axis=1, keepdims=True), 1)


def normalize_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize each valid image to [0, 1] to remove differences in exposure and background."""
    images = spark.read.parquet(f"{data_dir}/garment_images.parquet")

    @F.arrow_udf("array<float>")
    def normalize_pixels(pixels: pa.Array) -> pa.Array:
        return to_list_array(stretch_contrast(pixels))

    normalized = images.where(is_valid_image()).select(
        "image_id",
        F.array_min("pixels").cast("int").alias("darkest"),
        F.array_max("pixels").cast("int").alias("brightest"),
        normalize_pixels("pixels").alias("scaled_pixels"),
    )

    if output_dir:
        normalized.write.parquet(f"{output_dir}/normalized_pictures")
    return normalized


def normalize_pixel_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale each pixel position to [0, 1] across the images in the same ``image_set``."""
    images = spark.read.parquet(f"{data_dir}/garment_images.parquet").where(
        is_valid_image()
    )

    def compute_batch_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate each batch to two rows per image set: the per-pixel minimum and maximum."""
        for batch in batches:
            for image_set, indices in (
                batch.select(["image_set"])
                .to_pandas()
                .groupby("image_set")
                .indices.items()
            ):
                group_pixels = to_matrix(batch["pixels"])[indices]
                batch_bounds = to_list_array(
                    np.array([group_pixels.min(axis=0), group_pixels.max(axis=0)])
                )
                yield pa.record_batch(
                    {"image_set": [image_set] * 2, "pixels": batch_bounds}
                )

    ensure_checkpoint_dir(spark)
    pixel_df = images.select("image_set", "pixels")
    bounds = fit_minmax(
        pixel_df.mapInArrow(compute_batch_bounds, pixel_df.schema),
        "pixels",
        "image_set",
    ).checkpoint()
    normalized = apply_minmax(images, bounds, "pixels", "image_set", "image_id").select(
        "image_id",
        "image_set",
        F.col("pixels").cast("array<float>").alias("scaled_pixels"),
    )

    if output_dir:
        normalized.write.parquet(f"{output_dir}/position_normalized_pictures")
    return normalized


def random_hflip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Augment the training images by flipping each one horizontally with probability 0.5 in every epoch."""
    images = spark.read.parquet(f"{data_dir}/garment_images.parquet")

    @F.arrow_udf("pixels array<smallint>, pixel_sum bigint")
    def flip_horizontally(pixels: pa.Array, flip_mask: pa.Array) -> pa.Array:
        batch = to_matrix(pixels).reshape(-1, IMAGE_SIDE_LENGTH, IMAGE_SIDE_LENGTH)
        augmented_batch = np.where(
            flip_mask.to_numpy(zero_copy_only=False)[:, None, None],
            batch[:, :, ::-1],
            batch,
        )
        fields = [
            to_list_array(augmented_batch.reshape(len(pixels), -1)),
            batch.sum(axis=(1, 2), dtype=np.int64),
        ]
        return pa.StructArray.from_arrays(fields, ["pixels", "pixel_sum"])

    augmented = (
        images.where((F.col("image_set") == "train") & is_valid_image())
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
        .withColumn(
            "flipped", F.xxhash64(F.lit(f"mirror:{seed}"), "epoch", "image_id") < 0
        )
        .withColumn("picture", flip_horizontally("pixels", "flipped"))
        .select("image_id", "epoch", "flipped", "picture.*")
    )

    if output_dir:
        augmented.write.partitionBy("epoch").parquet(f"{output_dir}/augmented_pictures")
    return augmented


def fit_nearest_mean(
    images: DataFrame, labels: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a nearest-mean (nearest centroid) classifier on the training images and return its weights and biases.

    For an image x scaled to [0, 1] and a class mean m, the linear score x.m - m.m / 2 is largest where |x - m| is
    smallest. Classes with no training images get NaN.
    """
    train_df = images.where((F.col("image_set") == "train") & is_valid_image())
    train_df = train_df.join(
        labels.where(F.col("class_id").between(0, N_CLASSES - 1)), "image_id"
    )
    zero_value = np.zeros((N_CLASSES, 1 + IMAGE_SIDE_LENGTH**2), np.int64)

    def compute_class_totals(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = zero_value.copy()
        for batch in batches:
            pixel_matrix = to_matrix(batch["pixels"])
            class_ids = batch["class_id"].to_numpy()
            for class_id, count in enumerate(np.bincount(class_ids)):
                totals[class_id] += np.append(
                    count, pixel_matrix[class_ids == class_id].sum(axis=0)
                )
        return totals

    totals = sum_over_partitions(
        train_df.select("class_id", "pixels"), compute_class_totals, zero_value
    )
    weights = totals[:, 1:] / np.where(totals[:, :1] > 0, totals[:, :1], np.nan) / 255
    return weights, -(weights**2).sum(axis=1) / 2


def classify_linear(
    images: DataFrame, weights: np.ndarray, biases: np.ndarray
) -> DataFrame:
    """Add ``scores`` (null for untrained classes), ``top_score`` and ``predicted_class`` (lowest class id on ties)."""

    @F.arrow_udf("array<double>")
    def compute_class_scores(pixels: pa.Array) -> pa.Array:
        # Unlike a matrix product, vecdot sums every image in the same order, so identical images get identical scores.
        return to_list_array(
            np.vecdot(to_matrix(pixels)[:, None, :] / 255, weights) + biases
        )

    return (
        images.withColumn("scores", compute_class_scores("pixels"))
        .withColumn("top_score", F.array_max("scores"))
        .withColumn(
            "predicted_class",
            (F.array_position("scores", F.col("top_score")) - 1).cast("int"),
        )
    )


def argmax_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every valid image, labeled or not, with the nearest-mean baseline."""
    images = spark.read.parquet(f"{data_dir}/garment_images.parquet")
    labels = spark.read.parquet(f"{data_dir}/garment_labels.parquet")

    weights, biases = fit_nearest_mean(images, labels)
    predictions = classify_linear(
        images.where(is_valid_image()), weights, biases
    ).select("image_id", "image_set", "predicted_class", "top_score")

    if output_dir:
        predictions.write.parquet(f"{output_dir}/baseline_predictions")
    return predictions


def cross_entropy_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute mean softmax cross-entropy and accuracy of the nearest-mean baseline per image set and true class."""
    images = spark.read.parquet(f"{data_dir}/garment_images.parquet")
    labels = spark.read.parquet(f"{data_dir}/garment_labels.parquet")

    weights, biases = fit_nearest_mean(images, labels)
    trained_classes = np.flatnonzero(np.isfinite(biases)).tolist()
    scored = classify_linear(images.where(is_valid_image()), weights, biases)

    # Log-sum-exp trick: subtracting the max score keeps every exponent at or below 0, which prevents overflow.
    max_score = F.col("top_score")
    sum_exp = F.aggregate(
        F.array_compact("scores"),
        F.lit(0.0),
        lambda acc, score: acc + F.exp(score - max_score),
    )
    mean_loss = F.avg(F.log(sum_exp) + (max_score - F.get("scores", "class_id")))
    losses = (
        scored.join(labels.where(F.col("class_id").isin(trained_classes)), "image_id")
        .groupBy("image_set", "class_id")
        .agg(
            F.count("*").alias("n_images"),
            F.when(mean_loss < 1e-6, 0.0).otherwise(mean_loss).alias("mean_loss"),
            F.avg((F.col("predicted_class") == F.col("class_id")).cast("double")).alias(
                "accuracy"
            ),
        )
    )

    if output_dir:
        losses.write.parquet(f"{output_dir}/baseline_losses")
    return losses


def sample_images(images: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` images uniformly without replacement and add a one-based ``slot`` index."""
    hashed = images.select(
        F.xxhash64(F.lit(f"review:{seed}"), "image_id").alias("draw"), "*"
    )
    sampled = hashed.orderBy("draw", "image_id").limit(size)
    return (
        sampled.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("drawn"))
        .select(F.posexplode("drawn").alias("place", "picture"))
        .select((F.col("place") + 1).alias("slot"), "picture.*")
        .drop("draw")
    )


def sample_for_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Return a random sample of test images with their true and predicted class names for manual review."""
    images = spark.read.parquet(f"{data_dir}/garment_images.parquet")
    labels = spark.read.parquet(f"{data_dir}/garment_labels.parquet")

    candidates = images.where((F.col("image_set") == "test") & is_valid_image()).join(
        labels.where(F.col("class_id").between(0, N_CLASSES - 1)), "image_id"
    )
    weights, biases = fit_nearest_mean(images, labels)
    class_names = F.lit(GARMENT_NAMES)
    sample = classify_linear(
        sample_images(candidates, size, seed), weights, biases
    ).select(
        "slot",
        "image_id",
        F.get(class_names, "class_id").alias("true_name"),
        F.get(class_names, "predicted_class").alias("predicted_name"),
        candidates.agg(F.count("*")).scalar().alias("n_candidates"),
    )

    if output_dir:
        sample.write.parquet(f"{output_dir}/picture_sample")
    return sample
