"""End-to-end classification pipelines for solar flares, tumours and garments."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.partitioning import (
    join_lookup,
    salted_join,
    add_sorted_positions,
)
from fitloom.functions.rules import finite_or_null, is_complete_sample, is_major_flare
from fitloom.models import cnn, kernel_svm, linear_svm
from fitloom.operators.evaluation import OUTCOMES, confusion_counts, with_rates
from fitloom.operators.features import apply_minmax, fit_minmax
from fitloom.operators.images import validate_image_label_pairs, sample_images
from fitloom.operators.splits import TEST_AND_VALIDATION, assign_stratified_splits
from fitloom.operators.time_windows import (
    ISSUE_INTERVAL_HOURS,
    LEAD_HOURS,
    clean_readings,
    build_forecast_features,
    next_issue_time,
    summarize_slots,
)
from fitloom.sources.array_files import read_flare_folders, read_idx_pairs
from fitloom.sources.csv_files import read_csv_table
from fitloom.sources.file_access import list_files
from fitloom.storage import ensure_checkpoint_dir, new_run_dir
from fitloom.tables import GARMENT_NAMES, SAMPLE_ARRAYS, TUMOUR_CASES_SCHEMA


def flare_model_input_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model input by labeling, cleaning, scaling and ordering each period's flare samples.

    Writes ``unknown_entries`` (order entries with no matching sample) and ``removed_samples`` (the number of samples
    dropped by cleaning in each period). Returns ``model_input``.
    """
    output_dir = output_dir or new_run_dir(spark, "flare_model_input_job")
    samples = spark.read.parquet(f"{data_dir}/flare_samples.parquet")
    order = spark.read.parquet(f"{data_dir}/flare_order.parquet")

    scaled, _ = kernel_svm.scale_samples(samples)
    entries = salted_join(
        order,
        scaled.select("sample_id", "dataset", "label", "features"),
        ["sample_id"],
        "seq",
    )
    model_input = add_sorted_positions(entries, ["seq"], by=["dataset"])
    model_input = model_input.select("dataset", "pos", "sample_id", "label", "features")
    removed_counts = samples.groupBy("dataset").agg(
        F.count("*").alias("n_samples"),
        F.count_if(~is_complete_sample()).alias("n_removed"),
    )
    joined = salted_join(order, samples, ["sample_id"], "seq", "left")
    unmatched = joined.filter(F.col("sample_class").isNull()).select(*order.columns)

    model_input.write.parquet(f"{output_dir}/model_input")
    unmatched.write.parquet(f"{output_dir}/unknown_entries")
    removed_counts.write.parquet(f"{output_dir}/removed_samples")
    return spark.read.parquet(f"{output_dir}/model_input")


def flare_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    npy_folder: str | None = None,
    c_values: Sequence[float] = kernel_svm.GRID_C_VALUES,
    gammas: Sequence[str] = kernel_svm.GRID_GAMMAS,
    n_landmarks: int = kernel_svm.LANDMARKS,
    shard_rows: int = kernel_svm.SHARD_ROWS,
    tolerance: float = kernel_svm.SOLVER_TOLERANCE,
) -> DataFrame:
    """For each period, select feature blocks, tune a kernel SVM on them, and evaluate it on the last 20% of samples.

    If ``npy_folder`` is given, each folder of flare matrices under it is a dataset. Returns ``forecast_summary`` and
    writes ``unknown_entries``, the cross-validation scores of every subset and of the tuned model (``subset_scores``,
    ``tuned_scores``), ``subset_confusion`` on the last 25%, and the final models' ``support_vectors`` and
    ``feature_bounds``.
    """
    output_dir = output_dir or new_run_dir(spark, "flare_forecast_job")
    ensure_checkpoint_dir(spark)
    if npy_folder:
        samples, order, invalid_folders = read_flare_folders(
            list_files(spark, npy_folder)
        )
        invalid_folders.write.parquet(f"{output_dir}/unsound_folders")
        renames = {"folder_id": "dataset", "sample_no": "sample_id", "pos": "seq"}
        sample_class = (
            F.when(F.col("label") == 1, "pos").otherwise("neg").alias("sample_class")
        )
        samples = samples.withColumnsRenamed(renames).select(
            "dataset", "sample_id", sample_class, *SAMPLE_ARRAYS
        )
        # Both DataFrames are reused below, so checkpoint them to avoid decoding the files again.
        samples = samples.checkpoint()
        order = order.withColumnsRenamed(renames).checkpoint()
        sample_key = ["dataset", "sample_id"]
    else:
        samples = spark.read.parquet(f"{data_dir}/flare_samples.parquet")
        order = spark.read.parquet(f"{data_dir}/flare_order.parquet")
        sample_key = ["sample_id"]

    scaled, bounds = kernel_svm.scale_samples(samples)
    entries = salted_join(order, scaled, sample_key, "seq")
    examples = kernel_svm.fold_examples(entries, n_landmarks, test_percents=[25, 20])
    split_no = F.col("split_no")
    n_folds = kernel_svm.N_FOLDS
    is_cv_fold = split_no < n_folds
    is_last_quarter = split_no == n_folds
    is_last_fifth = split_no == n_folds + 1

    # Select feature blocks by cross-validation. The same pass also evaluates every subset on the last 25%.
    subsets = kernel_svm.subset_trials(
        examples.datasets, kernel_svm.DEFAULT_C, "scale", True, first_subset=1
    )
    subset_examples = examples.only_splits(is_cv_fold | is_last_quarter)
    subset_models = kernel_svm.fit_models(
        subset_examples, subsets, shard_rows, tolerance
    )
    subset_outcomes = kernel_svm.count_outcomes(examples, subset_models).checkpoint()
    subsets = kernel_svm.rank_trials(
        subset_outcomes.filter(is_cv_fold), subsets
    ).checkpoint()

    # Run a hyperparameter grid search on the best subset.
    grid = kernel_svm.grid_trials(subsets.filter(F.col("is_best")), c_values, gammas)
    grid_models = kernel_svm.fit_models(
        examples.only_splits(is_cv_fold), grid, shard_rows, tolerance
    )
    grid_outcomes = kernel_svm.count_outcomes(examples, grid_models).checkpoint()
    best_trials = (
        kernel_svm.rank_trials(grid_outcomes, grid)
        .filter(F.col("is_best"))
        .checkpoint()
    )

    # Refit the best trial with the last 20% held out, then evaluate it on that holdout.
    final_models = kernel_svm.fit_models(
        examples.only_splits(is_last_fifth), best_trials, shard_rows, tolerance
    )
    test_outcomes = kernel_svm.count_outcomes(examples, final_models)
    param_columns = ["feature_set", "c_value", "gamma", "balanced"]
    summary = (
        examples.datasets.join(best_trials, "dataset")
        .join(
            test_outcomes.select("dataset", F.col("n_rows").alias("n_test"), *OUTCOMES),
            "dataset",
        )
        .select(
            "dataset",
            "n_neg",
            "n_pos",
            "n_test",
            *param_columns,
            F.col("mean_tss").alias("cv_tss"),
            *OUTCOMES,
        )
    )

    trial_key = ["dataset", "trial_no"]
    score_columns = [
        "dataset",
        *param_columns,
        split_no.alias("fold"),
        "tss",
        "mean_tss",
        "tss_deviation",
        "is_best",
    ]
    subset_scores = subsets.join(subset_outcomes.filter(is_cv_fold), trial_key).select(
        *score_columns
    )
    tuned_scores = best_trials.join(grid_outcomes, trial_key).select(*score_columns)
    confusion = subsets.join(subset_outcomes.filter(is_last_quarter), trial_key).select(
        "dataset", "feature_set", *OUTCOMES
    )
    joined = salted_join(order, samples, sample_key, "seq", "left")
    unmatched = joined.filter(F.col("sample_class").isNull()).select(*order.columns)

    summary.write.parquet(f"{output_dir}/forecast_summary")
    unmatched.write.parquet(f"{output_dir}/unknown_entries")
    subset_scores.write.parquet(f"{output_dir}/subset_scores")
    tuned_scores.write.parquet(f"{output_dir}/tuned_scores")
    confusion.write.parquet(f"{output_dir}/subset_confusion")
    kernel_svm.to_support_vectors(final_models).write.parquet(
        f"{output_dir}/support_vectors"
    )
    bounds.write.parquet(f"{output_dir}/feature_bounds")
    return spark.read.parquet(f"{output_dir}/forecast_summary")


def flare_backtest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c_value: float = kernel_svm.DEFAULT_C,
    gamma: str = "scale",
    balanced: bool = True,
    n_landmarks: int = kernel_svm.LANDMARKS,
    shard_rows: int = kernel_svm.SHARD_ROWS,
    tolerance: float = kernel_svm.SOLVER_TOLERANCE,
) -> DataFrame:
    """Backtest the 24-hour flare forecast on the raw feeds using a chronological train/test split.

    A forecast point is a region at a six-hourly issue time. Its features use only data observed by then, and its label
    indicates whether a major flare peaked in the next 24 hours. The latest 20% of points form the test set. Training
    ends 24 hours earlier to prevent label leakage from the test period. Returns ``test_forecasts`` and writes
    ``support_vectors``, ``feature_bounds`` and ``test_skill``.
    """
    output_dir = output_dir or new_run_dir(spark, "flare_backtest_job")
    readings = spark.read.parquet(f"{data_dir}/region_readings.parquet")
    flares = spark.read.parquet(f"{data_dir}/flare_events.parquet").dropDuplicates(
        ["flare_id"]
    )

    ensure_checkpoint_dir(spark)
    issued_at = F.col("issued_at")
    lead = timedelta(hours=LEAD_HOURS)
    step = F.lit(timedelta(hours=ISSUE_INTERVAL_HOURS))
    slots = summarize_slots(clean_readings(readings)).checkpoint()
    first_issue = next_issue_time(F.col("time"))
    forecast_points = (
        slots.select(
            "region_id",
            F.explode(F.sequence(first_issue, first_issue + lead, step)).alias(
                "issued_at"
            ),
        )
        .filter(issued_at + lead <= readings.agg(F.max("observed_at")).scalar())
        .distinct()
        .checkpoint()
    )
    activity = flares.select(
        "region_id",
        F.col("peak_time").alias("time"),
        finite_or_null(F.col("activity_score")).alias("score"),
    )
    next_issue = next_issue_time(F.col("peak_time"))
    positive_labels = (
        flares.filter(is_major_flare(F.col("magnitude")))
        .select(
            "region_id",
            F.explode(F.sequence(next_issue - lead, next_issue - step, step)).alias(
                "issued_at"
            ),
        )
        .distinct()
        .withColumn("label", F.lit(1))
    )
    samples = (
        build_forecast_features(forecast_points, slots, activity)
        .join(positive_labels, ["region_id", "issued_at"], "left")
        .fillna(0, ["label"])
        .withColumns(
            {
                "dataset": F.lit("feeds"),
                "sample_id": F.xxhash64("region_id", "issued_at"),
            }
        )
        .checkpoint()
    )

    # There are only four issue times per day, so this window stays small regardless of the number of regions.
    n_later = F.sum("count").over(
        Window.partitionBy("dataset").orderBy(issued_at.desc())
    ) - F.col("count")
    test_start = (
        samples.groupBy("dataset", "issued_at")
        .count()
        .withColumn(
            "is_tested",
            5 * n_later < F.sum("count").over(Window.partitionBy("dataset")),
        )
        .agg(F.min(F.when(F.col("is_tested"), issued_at)))
        .checkpoint()
    )
    train_df = samples.filter(issued_at + lead <= test_start.scalar())
    test_df = samples.filter(issued_at >= test_start.scalar())

    fit_minmax(train_df, "features", "dataset").write.parquet(
        f"{output_dir}/feature_bounds"
    )
    bounds = spark.read.parquet(f"{output_dir}/feature_bounds")
    scaled_train = apply_minmax(train_df, bounds, "features", "dataset", "sample_id")
    model = kernel_svm.fit_on_all_rows(
        scaled_train, c_value, gamma, balanced, n_landmarks, shard_rows, tolerance
    )
    kernel_svm.to_support_vectors(model).write.parquet(f"{output_dir}/support_vectors")

    scaled_test = apply_minmax(test_df, bounds, "features", "dataset", "sample_id")
    decisions = kernel_svm.with_decisions(
        scaled_test, spark.read.parquet(f"{output_dir}/support_vectors")
    )
    (
        test_df.select(
            "region_id",
            "issued_at",
            "label",
            F.lit(train_df.count()).cast("bigint").alias("n_train"),
        )
        .join(
            decisions.select("region_id", "issued_at", "predicted"),
            ["region_id", "issued_at"],
            "left",
        )
        .write.parquet(f"{output_dir}/test_forecasts")
    )
    forecasts = spark.read.parquet(f"{output_dir}/test_forecasts")
    counts = forecasts.agg(
        *confusion_counts(actual=F.col("label") == 1, predicted=F.col("predicted") == 1)
    )
    with_rates(counts).select(*OUTCOMES, "tss").write.parquet(
        f"{output_dir}/test_skill"
    )
    return forecasts


def tumour_trainer_comparison_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    active_growth: int = 1,
    seed: int = 42,
    n_shards: int = 0,
) -> DataFrame:
    """Train linear SVMs with early stopping, mini-batches and active learning, and compare them on the same test set.

    Reads the tumour cases table or, if ``csv_path`` is given, CSV files with a matching header. Returns ``comparison``
    and writes ``weights`` with step counts, training ``losses`` and ``active_rounds``.
    """
    output_dir = output_dir or new_run_dir(spark, "tumour_trainer_comparison_job")
    if csv_path:
        cases = read_csv_table(spark, csv_path, TUMOUR_CASES_SCHEMA)
    else:
        cases = spark.read.parquet(f"{data_dir}/tumour_cases.parquet")

    ensure_checkpoint_dir(spark)
    cases = linear_svm.prepare_labeled_cases(cases)
    cases = assign_stratified_splits(
        cases, "case_id", "label", [-1, 1], TEST_AND_VALIDATION, seed
    ).checkpoint()
    split_name = F.col("split_name")
    split_names = ("train", "valid", "test")
    # Each split is standardized using its own means and standard deviations.
    splits = [cases.filter(split_name == name) for name in split_names]
    splits = [
        split.withColumn(
            "signed", linear_svm.standardize_features(split, F.col("label"))
        )
        for split in splits
    ]
    vectors = (
        reduce(DataFrame.union, splits)
        .select("case_id", "label", "signed", "split_name")
        .checkpoint()
    )
    split_sizes = vectors.agg(
        *(F.count_if(split_name == name).alias(f"n_{name}") for name in split_names)
    ).first()

    train_valid_df = vectors.filter(split_name != "test").withColumn(
        "trains", split_name == "train"
    )
    active_fit, active_rounds = linear_svm.train_with_active_learning(
        train_valid_df, growth=active_growth, seed=seed, n_shards=n_shards
    )
    sgd_update = linear_svm.make_hinge_update(c_value=5.0, rate=0.002)
    mini_batch_update = linear_svm.make_hinge_update(c_value=1.0, rate=0.03)
    fits = {
        "early_stop": linear_svm.train_stochastic(
            train_valid_df,
            sgd_update,
            batch_size=1,
            epochs=1,
            stop_early=True,
            seed=seed,
            n_shards=n_shards,
        ),
        "mini_batch": linear_svm.train_stochastic(
            train_valid_df,
            mini_batch_update,
            batch_size=16,
            epochs=2,
            seed=seed,
            n_shards=n_shards,
        ),
        "active": active_fit,
    }

    models = F.map_from_arrays(
        F.lit(list(fits)), F.array(*(F.lit(fit.weights) for fit in fits.values()))
    )
    counts = (
        vectors.filter(split_name == "test")
        .select("label", "signed", F.explode(models).alias("trainer", "weights"))
        .withColumn(
            "says_malignant", F.col("label") * linear_svm.dot("signed", "weights") > 0
        )
        .groupBy("trainer")
        .agg(
            *confusion_counts(
                actual=F.col("label") == 1, predicted=F.col("says_malignant")
            )
        )
    )
    counts = (
        spark.tvf.explode(F.lit(list(fits)))
        .toDF("trainer")
        .join(counts, "trainer", "left")
        .fillna(0)
    )
    comparison = with_rates(counts).select(
        "trainer",
        *(
            F.lit(size).cast("bigint").alias(name)
            for name, size in split_sizes.asDict().items()
        ),
        "accuracy",
        "pos_precision",
        F.col("tpr").alias("pos_recall"),
    )
    weights = spark.createDataFrame(
        [
            (trainer, fit.n_steps, term, weight)
            for trainer, fit in fits.items()
            for term, weight in zip(linear_svm.TERMS, fit.weights.tolist())
        ],
        "trainer string, n_steps bigint, term string, weight double",
    )
    losses = spark.createDataFrame(
        [(trainer, *row) for trainer, fit in fits.items() for row in fit.losses],
        "trainer string, step_no bigint, train_loss double, valid_loss double",
    )

    comparison.write.parquet(f"{output_dir}/comparison")
    weights.write.parquet(f"{output_dir}/weights")
    losses.write.parquet(f"{output_dir}/losses")
    active_rounds.write.parquet(f"{output_dir}/active_rounds")
    return spark.read.parquet(f"{output_dir}/comparison")


def garment_cnn_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    idx_folder: str | None = None,
    epochs: int = 15,
    seed: int = 0,
    rate: float = 0.001,
    momentum: float = 0.9,
    batch_size: int = 16,
    n_shards: int = 0,
) -> DataFrame:
    """Train the garment CNN with a stratified 10% validation split, and measure its test accuracy.

    Reads the image and label tables or, if ``idx_folder`` is given, the IDX files under it. Returns ``epochs`` (losses
    per epoch) and writes ``unpaired`` ids, ``network_weights`` and a ``picture_sample`` for visual inspection.
    """
    output_dir = output_dir or new_run_dir(spark, "garment_cnn_job")
    ensure_checkpoint_dir(spark)
    if idx_folder:
        loaded, rejected = read_idx_pairs(list_files(spark, idx_folder))
        rejected.write.parquet(f"{output_dir}/rejected_pairs")
        loaded = loaded.withColumn(
            "image_id", F.concat_ws("/", "folder_id", "image_set", "row_no")
        ).checkpoint()
        images = loaded.select(
            "image_id", "image_set", F.col("pixels").cast("array<smallint>")
        )
        labels = loaded.select("image_id", "class_id")
    else:
        images = spark.read.parquet(f"{data_dir}/garment_images.parquet")
        labels = spark.read.parquet(f"{data_dir}/garment_labels.parquet")

    # Match labels and assign splits using only the ids, then join the pixels back.
    pairs = validate_image_label_pairs(images, labels).drop("pixels").checkpoint()
    pairs.filter(F.col("status") != "ok").write.parquet(f"{output_dir}/unpaired")
    matched = pairs.filter(F.col("status") == "ok")
    train_valid_df, test_df = (
        matched.filter(F.col("image_set") == name) for name in ("train", "test")
    )
    train_valid_pixels, test_pixels = (
        images.filter(F.col("image_set") == name) for name in ("train", "test")
    )
    test_df = join_lookup(
        test_pixels, test_df.select("image_id", "class_id"), ["image_id"], "image_id"
    )

    classes = range(len(GARMENT_NAMES))
    splits = assign_stratified_splits(
        train_valid_df,
        "image_id",
        "class_id",
        classes,
        {"valid": Fraction(1, 10)},
        seed,
    )
    splits = splits.select(
        "image_id", "class_id", (F.col("split_name") == "train").alias("trains")
    ).checkpoint()
    labeled_images = join_lookup(
        train_valid_pixels.select("image_id", "pixels"),
        splits,
        ["image_id"],
        "image_id",
    )
    shards = cnn.shard_pictures(
        labeled_images, splits.count(), seed, n_shards
    ).persist()
    train_df = shards.filter(F.col("trains"))
    valid_df = shards.filter(~F.col("trains"))
    n_train, n_valid = shards.agg(
        F.count_if("trains"), F.count_if(~F.col("trains"))
    ).first()

    train_config = cnn.Recipe(rate, momentum, batch_size, seed)
    parameters = cnn.initial_parameters(seed)
    losses = {}
    for epoch in range(1, epochs + 1):
        parameters, train_loss = cnn.train_epoch(
            train_df, parameters, epoch, train_config
        )
        losses[epoch] = train_loss, cnn.mean_loss(valid_df, parameters)
    shards.unpersist()

    weights = cnn.to_weight_table(spark, parameters)
    test_predictions = cnn.classify(test_df, weights).drop("probabilities").persist()
    is_correct = (F.col("predicted_class") == F.col("class_id")).cast("double")
    n_test, accuracy = test_predictions.agg(F.count("*"), F.avg(is_correct)).first()
    report = spark.createDataFrame(
        [
            (epoch, n_train, n_valid, n_test, *losses[epoch], accuracy)
            for epoch in losses
        ],
        """epoch int, n_train bigint, n_valid bigint, n_test bigint, train_loss double, valid_loss double,
        test_accuracy double""",
    )
    sample = sample_images(test_predictions, 16, seed).select(
        "slot",
        "image_id",
        F.get(F.lit(GARMENT_NAMES), "class_id").alias("true_name"),
        F.get(F.lit(GARMENT_NAMES), "predicted_class").alias("predicted_name"),
        "pixels",
    )

    report.write.parquet(f"{output_dir}/epochs")
    weights.write.parquet(f"{output_dir}/network_weights")
    sample.write.parquet(f"{output_dir}/picture_sample")
    test_predictions.unpersist()
    return report
