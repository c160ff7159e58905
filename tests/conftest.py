"""Shared fixtures: a local Spark session and the test data directories.

Set ``TEST_DATA_DIR`` to the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

import math
import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from fitloom.functions import linalg
from tests.support import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # This ViewFs mount gives every local path an alias that only Hadoop can resolve.
        .config("spark.hadoop.fs.viewfs.mounttable.store.link./disk", "file:///")
        # This time zone has a DST transition in the month the feeds cover, which exposes timezone-dependent jobs.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def make_tables(tmp_path_factory, small_dir):
    """Return a factory that writes lists of rows as input tables in a new directory. Omitted columns are null."""

    def write_tables(**tables):
        data_dir = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            schema = pq.read_schema(f"{small_dir}/{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet"
            )
        return str(data_dir)

    return write_tables


@pytest.fixture(scope="session")
def empty_dir(make_tables):
    return make_tables(**dict.fromkeys(TABLES, []))


@pytest.fixture(scope="session")
def messy_dir(make_tables, small_dir):
    """Copy the small dataset and inject missing values, constant columns, ties, malformed strings and skewed keys."""
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        for name in TABLES
    }
    rng = random.Random(7)

    for name in (
        "country_years",
        "abalones",
        "tumour_cases",
        "region_readings",
        "flare_events",
    ):
        for row in rng.sample(tables[name], len(tables[name]) // 5):
            if float_cols := [
                column for column, value in row.items() if isinstance(value, float)
            ]:
                row[rng.choice(float_cols)] = rng.choice(
                    [None, math.nan, math.inf, -math.inf]
                )
    for name, column in (
        ("tumour_cases", "symmetry_se"),
        ("region_readings", "meanshr"),
    ):
        for row in tables[name]:
            row[column] = 0.25

    readings = tables["region_readings"]
    flares = tables["flare_events"]
    for row in readings[::3] + flares[::3]:
        row["region_id"] = readings[0]["region_id"]
    for i, flare in enumerate(flares[:30:3]):
        for hours in (24, 24, 30, 48):
            edge_case = {
                "region_id": flare["region_id"],
                "observed_at": flare["peak_time"] - timedelta(hours=hours),
            }
            readings.append(
                rng.choice(readings) | edge_case | {"reading_id": -len(readings)}
            )
        flares.append(
            flare
            | {
                "flare_id": -1 - i,
                "peak_time": flare["peak_time"] + timedelta(hours=24 * (i % 3)),
            }
        )
    # Rows with the same key must remain exact duplicates. Also add extra duplicates of a few rows.
    for name, key_cols in (
        ("region_readings", ["reading_id"]),
        ("flare_events", ["flare_id"]),
    ):
        first_by_key = {}
        tables[name] = [
            first_by_key.setdefault(tuple(map(row.get, key_cols)), row)
            for row in tables[name]
        ]
        tables[name] += tables[name][:5] * 4

    samples = tables["flare_samples"]
    for row in samples:
        if row["maxmin"]:
            row["maxmin"][3] = 2.5
    overrides = [
        {"historical": None},
        {"historical": []},
        {"historical": [math.nan]},
        {"maxmin": [None] * 18},
    ]
    overrides += [
        dict.fromkeys(["main_timechange", "historical", "maxmin"]),
        {"dataset": ""},
        {"sample_class": "POS"},
    ]
    for row, override in zip(samples, overrides):
        row.update(override)
    tables["flare_order"] += [
        {"seq": -i, "sample_id": samples[20]["sample_id"]} for i in range(1, 40)
    ]
    tables["flare_order"].append({"seq": 2**62, "sample_id": -1})

    edge_case_images = [
        None,
        [],
        [7] * 784,
        [None] + [0] * 783,
        [256] + [0] * 783,
        [-1] + [0] * 783,
        [0] * 785,
    ]
    for row, pixels in zip(tables["garment_images"], edge_case_images):
        row["pixels"] = pixels
    tables["garment_images"][10]["image_set"] = "Train"
    for row in tables["garment_labels"]:
        row["class_id"] = {4: -1}.get(row["class_id"], row["class_id"])
    tables["garment_labels"].append({"image_id": -5, "class_id": 3})

    edge_case_values = {
        "race": [
            None,
            "",
            "other",
            "Other ",
            "\u00e9",
            "e\u0301",
            "\U0001f600",
            "\uffee",
        ],
        "score_text": [None, "", "HIGH"],
        "dob": ["2001-02-30"],
        "screening_date": ["2021-03-14 02:30:00"],
        "c_offense_date": ["2021-03-04\n"],
        "is_recid": [None, 2],
    }
    for column, values in edge_case_values.items():
        for row, value in zip(
            rng.sample(tables["risk_screenings"], 3 * len(values)), 3 * values
        ):
            row[column] = value
    tables["risk_screenings"].append({"screening_id": -1})
    return make_tables(**tables)


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss after every action."""

    def with_executor_loss(action):
        # A local session cannot lose its executor, so drop its cached blocks and shuffle output instead.
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            jsc = spark.sparkContext._jsc
            for rdd_id in jsc.getPersistentRDDs():
                jsc.env().blockManager().master().removeRdd(rdd_id, True)
            jsc.env().mapOutputTracker().removeOutputsOnExecutor("driver")
            return result

        return wrapper

    dataframe_cls = type(spark.range(0))
    for action in ("collect", "count", "toArrow", "checkpoint"):
        monkeypatch.setattr(
            dataframe_cls, action, with_executor_loss(getattr(dataframe_cls, action))
        )
