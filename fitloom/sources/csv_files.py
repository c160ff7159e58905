"""Ingest raw CSV files, each with its own header.

Spark's CSV reader uses one header for a whole folder, cannot number the records of a file and cannot read files
stored as rows of a table. Records and fields are therefore parsed with regular expressions, which keeps the work
in the JVM. Files in a folder may be of any size, and on any file system that the session can access. Each is first
split into chunks on record boundaries and then parsed in parallel, even if quoted fields contain line breaks.

The dialect: commas, LF or CRLF, an optional byte order mark, and double-quoted fields that may contain commas, line
breaks and doubled quotes. An unclosed quote runs to the end of the file. Empty lines are skipped and nothing is
trimmed.
"""

import codecs
import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fitloom.sources.file_access import find_line_start, list_files, read_range
from fitloom.storage import ensure_checkpoint_dir, new_run_dir
from fitloom.tables import SOURCE_HEADERS, MISSING_TOKENS

CHUNK_BYTES = 16 * 2**20
BYTE_RANGE_FIELDS = {"path": pa.string(), "start": pa.int64(), "end": pa.int64()}
RANGE_COUNTS_SCHEMA = pa.schema(
    BYTE_RANGE_FIELDS
    | dict.fromkeys(["starts_quoted", "ends_quoted"], pa.bool_())
    | {"record_starts": pa.list_(pa.int64()), "n_records": pa.int64()}
)
CHUNK_SCHEMA = pa.schema(
    BYTE_RANGE_FIELDS
    | dict.fromkeys(["header_start", "header_end", "n_before"], pa.int64())
)

# The quantifiers are possessive, so matching never backtracks or recurses, however long a field is.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
RECORD_BYTES_RE = re.compile(RECORD_PATTERN.replace(r"\z", r"\Z").encode())
INTEGER_PATTERN = r"\A-?[0-9]++\z"
SHORT_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Maps each screening output column to its source header name and data type.
SCREENING_FIELDS = {
    "screening_id": ("id", "bigint"),
    "full_name": ("name", "string"),
    "age": ("age", "int"),
    "race": ("race", "string"),
    "c_charge_desc": ("c_charge_desc", "string"),
    "decile_score": ("decile_score", "int"),
    "decile_score_1": ("decile_score.1", "int"),
    "score_text": ("score_text", "string"),
}


def _count_records_in_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the records that start in each line-aligned byte range, for both possible initial quote states.

    A range begins either at a record boundary or, if ``starts_quoted``, inside a quoted field. ``record_starts`` holds
    the file offsets of its first two records.
    """
    for batch in batches:
        range_stats = []
        for byte_range in batch.to_pylist():
            lines = (
                byte_range["lines"]
                if byte_range["start"]
                else byte_range["lines"].removeprefix(codecs.BOM_UTF8)
            )
            for starts_quoted in (False, True) if byte_range["start"] else (False,):
                text = b'"' * starts_quoted + lines
                spans = [
                    match.span(1)
                    for match in RECORD_BYTES_RE.finditer(text)
                    if match[1]
                ]
                new_record_spans = spans[starts_quoted:]
                range_stats.append(
                    {name: byte_range[name] for name in ("path", "start", "end")}
                    | {
                        "starts_quoted": starts_quoted,
                        "ends_quoted": bool(spans) and spans[-1][1] == len(text),
                    }
                    | {
                        "record_starts": [
                            byte_range["end"] - len(text) + start
                            for start, _ in new_record_spans[:2]
                        ]
                    }
                    | {"n_records": len(new_record_spans)}
                )
        yield pa.RecordBatch.from_pylist(range_stats, RANGE_COUNTS_SCHEMA)


def _plan_chunks(surveys: pa.Table) -> pa.Table:
    """Track the quote state across one file's byte ranges, and split the file at the first record of each range."""
    split_points, record_starts, is_quoted, n_records, next_start = [], [], False, 0, 0
    for stats in surveys.sort_by("start").to_pylist():
        if (stats["start"], stats["starts_quoted"]) == (next_start, is_quoted):
            if stats["n_records"]:
                split_points.append((stats["record_starts"][0], max(n_records - 1, 0)))
                record_starts += stats["record_starts"]
            is_quoted, n_records, next_start = (
                stats["ends_quoted"],
                n_records + stats["n_records"],
                stats["end"],
            )
    # The header ends where the second record starts. It is prepended to every chunk except the first.
    chunks = [
        {
            "path": surveys["path"][0].as_py(),
            "start": start,
            "end": end,
            "n_before": record_offset,
        }
        | {"header_start": record_starts[0], "header_end": record_starts[min(i, 1)]}
        for i, ((start, record_offset), (end, _)) in enumerate(
            pairwise([*split_points, (next_start, None)])
        )
    ]
    return pa.Table.from_pylist(chunks, CHUNK_SCHEMA)


def read_in_chunks(files_df: DataFrame) -> DataFrame:
    """Read the files from ``list_files`` in chunks of about ``CHUNK_BYTES``, each a standalone CSV with a header.

    Returns the ``csv_files`` columns, with the path as ``file_id``, plus ``n_before``, the chunk's record offset.
    """
    spark = files_df.sparkSession
    ensure_checkpoint_dir(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    start, end = F.col("start"), F.col("end")
    body = read_range(spark, start, end - start)
    header = read_range(
        spark, F.col("header_start"), F.col("header_end") - F.col("header_start")
    )
    return (
        files_df.where(F.col("n_bytes") > 0)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(CHUNK_BYTES))),
        )
        .select("path", "start", F.least(start + CHUNK_BYTES, "n_bytes").alias("end"))
        .repartition(n_partitions)
        .withColumns(
            {"start": find_line_start(spark, start), "end": find_line_start(spark, end)}
        )
        .where(start < end)
        .withColumn("lines", body)
        .mapInArrow(_count_records_in_ranges, from_arrow_schema(RANGE_COUNTS_SCHEMA))
        .groupBy("path")
        .applyInArrow(_plan_chunks, from_arrow_schema(CHUNK_SCHEMA))
        .repartition(n_partitions)
        .checkpoint()
        .select(
            F.col("path").alias("file_id"),
            "n_before",
            F.make_valid_utf8(F.concat(header, body).cast("string")).alias("content"),
            F.substring_index("path", "/", -1).alias("file_name"),
        )
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        pattern = rf'(?s)\A"({QUOTED_TEXT_PATTERN})"?+(.*)'
        unescaped = F.replace(
            F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"'),
            F.concat(unescaped, F.regexp_extract(field, pattern, 2)),
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def split_records(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with ``header``, its column names, and ``records``, its unparsed records.

    A blank name at zero-based index i becomes ``Unnamed: i``, and the k-th duplicate of a name gets the suffix ``.k``.
    """
    lines, names = F.col("lines"), F.col("names")

    def deduplicate_name(name: Column, index: Column) -> Column:
        n_duplicates = index - F.size(F.array_remove(F.slice(names, 1, index), name))
        return (
            F.when(name == "", F.format_string("Unnamed: %d", index))
            .when(n_duplicates > 0, F.format_string("%s.%d", name, n_duplicates))
            .otherwise(name)
        )

    text = F.regexp_replace("content", "\\A\ufeff", "")
    return (
        files_df.withColumn(
            "lines",
            F.array_remove(F.regexp_extract_all(text, F.lit(RECORD_PATTERN)), ""),
        )
        .withColumns(
            {
                "names": split_fields(F.get(lines, 0)),
                "records": F.slice(lines, 2, F.size(lines)),
            }
        )
        .withColumn("header", F.transform(names, deduplicate_name))
        .drop("content", "lines", "names")
    )


def extract_fields(
    files_df: DataFrame, header_names: dict[str, str], strict: bool = False
) -> DataFrame:
    """Return one row per record: ``file_id``, one-based ``record_no``, ``too_long`` and the selected fields as strings.

    ``header_names`` maps each output column to its header name. Fields missing from the header or a short record are
    null. Columns are resolved once per file, so their order may differ between files. With ``strict``, a column also
    matches its output name, and a header that has neither name raises an error.
    """

    def find_column_index(column: str, header_name: str) -> Column:
        position = F.array_position("header", header_name)
        if strict:
            position = F.coalesce(
                F.nullifzero(F.array_position("header", column)), position
            )
            error = F.raise_error(
                F.format_string(
                    "The header of %s has no column %s", "file_id", F.lit(column)
                )
            )
            position = F.when(
                (position == 0) & (F.size("records") > 0), error
            ).otherwise(position)
        return position.cast("int") - 1

    column_indices = F.array(
        *(find_column_index(column, name) for column, name in header_names.items())
    )
    record_offset = (
        F.col("n_before")
        if "n_before" in files_df.columns
        else F.lit(0).alias("n_before")
    )
    return (
        split_records(files_df)
        .select(
            "file_id",
            record_offset,
            "records",
            column_indices.alias("places"),
            F.size("header").alias("width"),
        )
        # Exploding an expression rather than a column keeps Spark from adding a filter that parses each file again.
        .select(
            "*",
            F.posexplode(F.coalesce("records", F.array())).alias(
                "record_place", "record"
            ),
        )
        .withColumn("fields", split_fields(F.col("record")))
        .select(
            "file_id",
            (F.col("n_before") + F.col("record_place") + 1)
            .cast("bigint")
            .alias("record_no"),
            (F.size("fields") > F.col("width")).alias("too_long"),
            *(
                F.get("fields", F.col("places")[i]).alias(column)
                for i, column in enumerate(header_names)
            ),
        )
    )


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the CSV files at or under ``path`` into a DataFrame with the given schema.

    Columns are matched by schema name or source header name, in any order. A missing column raises an error. Fields
    that are empty or cannot be cast become null. The result is checkpointed, so the text is parsed only once.
    """
    fields = StructType.fromDDL(schema)
    header_names = {name: SOURCE_HEADERS.get(name, name) for name in fields.names}
    raw_df = extract_fields(
        read_in_chunks(list_files(spark, path)), header_names, strict=True
    )
    typed_columns = (
        F.nullif(field.name, F.lit("")).try_cast(field.dataType).alias(field.name)
        for field in fields
    )
    return raw_df.select(*typed_columns).checkpoint()


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load every delivered ``screenings.csv`` into a typed table, setting bad records aside instead of failing.

    Files come from the ``csv_files`` table, or from anywhere under ``folder``, where the path serves as ``file_id``.
    Stores ``rejected_records`` with a reason for each, and returns ``screenings``.
    """
    output_dir = output_dir or new_run_dir(spark, "csv_scan")
    if folder:
        files_df = read_in_chunks(
            list_files(spark, folder).where(F.col("file_name") == "screenings.csv")
        )
    else:
        files_df = spark.read.parquet(f"{data_dir}/csv_files.parquet").where(
            F.col("file_name") == "screenings.csv"
        )

    raw_df = extract_fields(
        files_df,
        {column: header_name for column, (header_name, _) in SCREENING_FIELDS.items()},
    )
    typed_columns = []
    reasons = [F.when(F.col("too_long"), "too_many_fields")]
    for column, (_, data_type) in SCREENING_FIELDS.items():
        value = text = F.when(~F.col(column).isin(MISSING_TOKENS), F.col(column))
        if data_type != "string":
            value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
            reasons.append(F.when(text.isNotNull() & value.isNull(), f"bad_{column}"))
        typed_columns.append(value.alias(column))
    records_df = raw_df.select(
        "file_id", "record_no", *typed_columns, F.coalesce(*reasons).alias("reason")
    ).persist()

    is_valid = F.col("reason").isNull()
    records_df.where(is_valid).drop("reason").write.parquet(f"{output_dir}/screenings")
    records_df.where(~is_valid).select("file_id", "record_no", "reason").write.parquet(
        f"{output_dir}/rejected_records"
    )
    records_df.unpersist()
    return spark.read.parquet(f"{output_dir}/screenings")


def csv_schema_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Infer the schema and count missing values for each distinct file name, using all records.

    Reads the ``csv_files`` table, or ``folder`` recursively. There is no sampling, so a single malformed number
    widens its column to string. Records with more fields than their header are skipped.
    """
    if folder:
        files_df = read_in_chunks(
            list_files(spark, folder).where(F.col("file_name").endswith(".csv"))
        )
    else:
        files_df = spark.read.parquet(f"{data_dir}/csv_files.parquet")

    # A file without valid records keeps one row with no fields, so that its columns are still listed.
    is_valid = F.col("record").isNotNull() & (F.size("fields") <= F.size("header"))
    fields = F.when(F.col("fits"), F.col("fields")).otherwise(F.array())
    cells_df = (
        split_records(files_df)
        .select("file_name", "header", F.explode_outer("records").alias("record"))
        .withColumn("fields", split_fields(F.col("record")))
        .withColumn("fits", is_valid)
        .select(
            "file_name",
            "fits",
            F.inline(F.arrays_zip("header", fields)).alias("column_name", "text"),
        )
    )

    text = F.col("text")
    is_present = ~text.isin(MISSING_TOKENS)
    # Types are ordered from narrowest to widest, so a column gets the widest type that any of its values needs.
    types = F.lit(["bigint", "double", "string"])
    type_index = (
        F.when(text.rlike(SHORT_INTEGER_PATTERN), 0)
        .when(text.rlike(DECIMAL_PATTERN), 1)
        .otherwise(2)
    )
    schemas_df = cells_df.groupBy("file_name", "column_name").agg(
        F.count_if(is_present).alias("n_present"),
        (F.count_if("fits") - F.count_if(is_present)).alias("n_missing"),
        F.coalesce(
            F.get(types, F.max(F.when(is_present, type_index))), F.lit("double")
        ).alias("inferred_type"),
    )

    if output_dir:
        schemas_df.write.parquet(f"{output_dir}/inferred_schemas")
    return schemas_df
