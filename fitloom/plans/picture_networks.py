"""Train one CNN per image size from raw IDX files, save the models, and classify the images."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fitloom.models import cnn
from fitloom.sources.array_files import delivered_files, read_idx_pairs
from fitloom.storage import new_run_dir

IMAGE_SIZE_COLUMNS = ["height", "width"]
IMAGE_KEY = ["folder_id", "image_set", "row_no"]
LOSS_SCHEMA = "height int, width int, epoch int, n_train bigint, train_loss double"
# Train this many image sizes concurrently, so a size with few images does not leave the cluster idle.
MAX_PARALLEL_SIZES = 8


def _has_size(height: int, width: int) -> Column:
    return (F.col("height") == height) & (F.col("width") == width)


def fit_networks_by_size(
    train_df: DataFrame, epochs: int, train_config: cnn.Recipe, n_shards: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Train a network for each ``height`` and ``width``, with one output per ``class_id`` seen at that size.

    The input also needs ``pixels`` and a unique ``image_id``. Sizes too small for two pooling layers are skipped.
    Returns all weights in one table, in the ``cnn.to_weight_table`` format, and the training loss by size and epoch.
    """
    spark = train_df.sparkSession

    def train_network(size: Row) -> tuple[DataFrame, list[tuple]]:
        network = cnn.Network(size.height, size.width, tuple(sorted(size.labels)))
        label_index = (
            F.array_position(F.lit(list(network.labels)), F.col("class_id")) - 1
        )
        images_df = train_df.filter(_has_size(size.height, size.width)).select(
            "image_id", "pixels", label_index.alias("class_id")
        )
        shards = cnn.shard_pictures(
            images_df, size.n_train, train_config.seed, n_shards
        ).persist()
        parameters = cnn.initial_parameters(train_config.seed, network)
        losses = []
        for epoch in range(1, epochs + 1):
            parameters, loss = cnn.train_epoch(
                shards, parameters, epoch, train_config, network
            )
            losses.append((size.height, size.width, epoch, size.n_train, loss))
        shards.unpersist()
        return cnn.to_weight_table(spark, parameters, network), losses

    sizes_df = (
        train_df.filter(F.least(*IMAGE_SIZE_COLUMNS) >= cnn.MIN_SIDE)
        .groupBy(*IMAGE_SIZE_COLUMNS)
        .agg(F.count("*").alias("n_train"), F.collect_set("class_id").alias("labels"))
    )
    with ThreadPoolExecutor(MAX_PARALLEL_SIZES) as pool:
        results = list(
            pool.map(
                inheritable_thread_target(spark)(train_network), sizes_df.collect()
            )
        )
    weights_df = reduce(
        DataFrame.union,
        [df for df, _ in results] or [spark.createDataFrame([], cnn.WEIGHT_SCHEMA)],
    )
    return weights_df, spark.createDataFrame(
        [row for _, losses in results for row in losses], LOSS_SCHEMA
    )


def classify_by_size(images_df: DataFrame, networks: DataFrame) -> DataFrame:
    """Add ``n_weights``, ``probabilities`` and ``predicted_class`` using the saved network for each image's size.

    These are null for sizes with no network. ``images_df`` is scanned once per size, so partition it by size.
    """
    weight_counts = (
        networks.groupBy(*IMAGE_SIZE_COLUMNS)
        .agg(F.sum(F.size("weights") + 1))
        .collect()
    )
    trained_sizes = [f"{height}x{width}" for height, width, _ in weight_counts]
    prediction_types = {
        "n_weights": "bigint",
        "probabilities": "array<double>",
        "predicted_class": "int",
    }
    prediction_dfs = [
        images_df.filter(
            ~F.concat_ws("x", *IMAGE_SIZE_COLUMNS).isin(trained_sizes)
        ).withColumns(
            {
                name: F.lit(None).cast(data_type)
                for name, data_type in prediction_types.items()
            }
        )
    ]
    for height, width, n_weights in weight_counts:
        scored_df = cnn.classify(
            images_df.filter(_has_size(height, width)),
            networks.filter(_has_size(height, width)),
        )
        prediction_dfs.append(scored_df.withColumn("n_weights", F.lit(n_weights)))
    return reduce(DataFrame.unionByName, prediction_dfs)


def idx_network_by_size_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    networks: DataFrame | None = None,
    epochs: int = 15,
    seed: int = 0,
    rate: float = 0.001,
    momentum: float = 0.9,
    batch_size: int = 16,
    n_shards: int = 0,
) -> DataFrame:
    """Load IDX files, train and save a network for each image size, and classify all images with the saved networks.

    Reads the ``array_files`` table, or ``folder`` recursively. Pass ``networks`` from an earlier run to skip training.
    Returns ``predictions`` and also writes the decoded ``pictures``, ``networks``, ``training_losses``, ``accuracy``
    by size and image set, and ``rejected_pairs`` and ``unclassified`` with a reason for each row.
    """
    output_dir = output_dir or new_run_dir(spark, "idx_network_by_size_job")
    decoded_df, rejected_df = read_idx_pairs(delivered_files(spark, data_dir, folder))
    rejected_df.write.parquet(f"{output_dir}/rejected_pairs")
    decoded_df.write.partitionBy(*IMAGE_SIZE_COLUMNS).parquet(f"{output_dir}/pictures")
    images_df = spark.read.schema(decoded_df.schema).parquet(f"{output_dir}/pictures")
    images_df = images_df.withColumn("image_id", F.concat_ws("/", *IMAGE_KEY))

    if networks is None:
        train_df = images_df.filter(F.col("image_set") == "train")
        config = cnn.Recipe(rate, momentum, batch_size, seed)
        weights_df, losses_df = fit_networks_by_size(train_df, epochs, config, n_shards)
        weights_df.write.parquet(f"{output_dir}/networks")
        losses_df.write.parquet(f"{output_dir}/training_losses")
        networks = spark.read.parquet(f"{output_dir}/networks")

    columns = [
        *IMAGE_KEY,
        *IMAGE_SIZE_COLUMNS,
        "class_id",
        "n_weights",
        "probabilities",
        "predicted_class",
    ]
    classify_by_size(images_df, networks).select(*columns).write.parquet(
        f"{output_dir}/predictions"
    )
    results_df = spark.read.parquet(f"{output_dir}/predictions")
    has_network = F.col("n_weights").isNotNull()
    predictions_df = results_df.filter(has_network)

    reason = F.when(F.least(*IMAGE_SIZE_COLUMNS) < cnn.MIN_SIDE, "too small").otherwise(
        "no training pictures of this size"
    )
    unclassified_df = results_df.filter(~has_network).select(
        *IMAGE_KEY, *IMAGE_SIZE_COLUMNS, reason.alias("reason")
    )
    is_correct = (F.col("predicted_class") == F.col("class_id")).cast("double")
    accuracy_df = predictions_df.groupBy(*IMAGE_SIZE_COLUMNS, "image_set").agg(
        F.count("*").alias("n_pictures"), F.avg(is_correct).alias("accuracy")
    )

    unclassified_df.write.parquet(f"{output_dir}/unclassified")
    accuracy_df.write.parquet(f"{output_dir}/accuracy")
    return predictions_df
