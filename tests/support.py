"""Building small tables for tests, and comparing a job's result with what it should be."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = [
    "country_years",
    "abalones",
    "flare_samples",
    "flare_order",
    "region_readings",
    "flare_events",
    "tumour_cases",
    "garment_images",
    "garment_labels",
    "risk_screenings",
    "csv_files",
    "array_files",
]


def read_table(folder: str | Path, name: str) -> pd.DataFrame:
    """An input table in pandas."""
    return pd.read_parquet(f"{folder}/{name}.parquet")


def mounted(path: str | Path) -> str:
    """The name of a local path under the test session's ``viewfs`` mount."""
    return f"viewfs://store/disk{path}"


def to_sorted_pandas(result: DataFrame, *order: str) -> pd.DataFrame:
    """A job's result in pandas, sorted by the given columns."""
    return result.toArrow().to_pandas().sort_values(list(order), ignore_index=True)


def write_shuffled_table(
    source: str | Path, name: str, target: Path, n_files: int = 3
) -> str:
    """Copy a table into ``target`` with its rows shuffled and spread over several files."""
    table = pq.read_table(f"{source}/{name}.parquet")
    (target / f"{name}.parquet").mkdir(parents=True)
    for no, rows in enumerate(
        np.array_split(np.random.default_rng(1).permutation(len(table)), n_files)
    ):
        pq.write_table(
            table.take(rows), target / f"{name}.parquet" / f"part-{no}.parquet"
        )
    return str(target)


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Same columns, types and rows in any order. Floating-point values may differ by rounding only."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    plain = [field for field in actual.schema if not pa.types.is_nested(field.type)]
    order = [
        (field.name, "ascending")
        for field in sorted(plain, key=lambda field: pa.types.is_floating(field.type))
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        values = (array.to_numpy(zero_copy_only=False) for array in (actual, expected))
        np.testing.assert_allclose(*values, rtol=1e-8, atol=1e-10, err_msg=name)
    else:
        assert actual.to_pylist() == expected.to_pylist(), name
