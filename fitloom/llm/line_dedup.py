"""Incrementally deduplicate lines across documents using an index of sorted runs.

A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. The index maps the 128-bit hash of
every key seen so far to the first document that contains it. It consists of *runs*: Parquet tables, bucketed and
sorted by hash. Each batch is anti-joined against every active run with a sort-merge join, which shuffles only the
batch, and the new hashes are written as a level-0 run. Every ``fanout`` runs of one level are compacted into a run of
the next level, so the number of runs a batch reads is logarithmic in the number of earlier batches.

Runs are immutable and never deleted, and their paths are derived from the batch numbers. Reprocessing a batch is
therefore idempotent, and the index needs no separate metadata.
"""

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.partitioning import fits_broadcast
from fitloom.llm.text import WHITESPACE
from fitloom.storage import ensure_checkpoint_dir, is_committed, new_run_dir


def dedup_lines(
    docs: DataFrame, min_chars: int = 10, n_batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Drop each line whose key has at least ``min_chars`` code points and also occurs under a smaller ``doc_id``.

    Documents are added to a new index in ``n_batches`` ascending ``doc_id`` ranges; batching does not affect the
    result. Returns every row with ``text`` set to the remaining lines, plus ``n_lines`` (before deduplication) and
    ``n_dropped``, which overwrite input columns of the same names.

    Lines repeated only within one document are kept. A null or empty text counts as one empty line and is returned
    unchanged. Rows that share a ``doc_id`` count as one document. Rows with a null ``doc_id`` are neither indexed nor
    deduplicated. Texts and lines are never truncated, other columns pass through, and empty input gives empty output.
    """
    spark = docs.sparkSession
    work_dir = new_run_dir(spark, "dedup_lines")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    upper_bounds = docs.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    batch_no_expr = sum(
        ((F.col("doc_id") > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    lines = _hash_lines(docs, min_chars).withColumn("batch_no", batch_no_expr)
    lines.write.partitionBy("batch_no").parquet(f"{work_dir}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{work_dir}/lines")

    duplicates = lines.limit(0)
    for batch_no in range(n_batches):
        batch = lines.filter(F.col("batch_no") == batch_no)
        run = _write_index_run(batch, f"{work_dir}/index", batch_no, n_buckets, fanout)
        duplicates = duplicates.unionByName(
            batch.join(run, ["line_hash", "doc_id"], "left_anti")
        )
    return _remove_lines(docs, duplicates)


def dedup_new_batch(
    docs: DataFrame,
    index_dir: str,
    batch_no: int,
    n_buckets: int,
    min_chars: int = 10,
    fanout: int = 3,
) -> DataFrame:
    """Deduplicate a batch against all earlier batches and add its new lines to the persistent index in ``index_dir``.

    Batches must be numbered consecutively from 0, and the other settings must not change for the life of the index.
    A line is kept in the first batch that contains it, under the smallest ``doc_id``. See ``dedup_lines`` for the
    output format.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _hash_lines(docs, min_chars).checkpoint()
    run = _write_index_run(lines, index_dir, batch_no, n_buckets, fanout)
    return _remove_lines(docs, lines.join(run, ["line_hash", "doc_id"], "left_anti"))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash each line that is long enough to deduplicate. ``text_hash`` distinguishes rows that share a ``doc_id``."""
    line = F.col("line")
    # lower() is much faster than translate(), but it also lowercases non-ASCII letters, so use it only on ASCII lines.
    dedup_key = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select(
            F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
        )
        .select(
            "doc_id",
            "text_hash",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("line", F.btrim(line, F.lit(WHITESPACE)))
        .filter(F.length(line) >= min_chars)
        .select(
            F.unhex(F.md5(dedup_key)).alias("line_hash"),
            "doc_id",
            "text_hash",
            "line_no",
        )
    )


def get_active_runs(n_batches: int, fanout: int) -> list[range]:
    """Return each active run's batch range. Each base-``fanout`` digit of ``n_batches`` is one level's run count."""
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    runs, end, span = [], n_batches, 1
    while end:
        if end % (span * fanout):
            runs.append(range(end - span, end))
            end -= span
        else:
            span *= fanout
    return runs


def _write_index_run(
    lines: DataFrame, index_dir: str, batch_no: int, n_buckets: int, fanout: int
) -> DataFrame:
    """Write and return the batch's run: the hashes not seen in earlier batches, each with its smallest ``doc_id``."""
    spark = lines.sparkSession
    # Spark reads bucketing metadata only from the catalog, so register runs as external tables while they are in use.
    temp_tables = []

    def get_run_path(batches: range) -> str:
        return f"{index_dir}/buckets-{n_buckets}/batches-{batches[0]}-{batches[-1]}"

    def write_run(hashes: DataFrame, batches: range) -> None:
        temp_tables.append(f"line_run_{uuid.uuid4().hex}")
        (
            hashes.repartition(n_buckets, "line_hash")
            .write.bucketBy(n_buckets, "line_hash")
            .sortBy("line_hash")
            .saveAsTable(temp_tables[-1], format="parquet", path=get_run_path(batches))
        )

    def load_run(batches: range) -> DataFrame:
        """Load a run, first compacting it from the level below if it has not been committed yet."""
        if len(batches) > 1 and not is_committed(spark, get_run_path(batches)):
            span = len(batches) // fanout
            merged = load_run(batches[:span])
            for start in range(span, len(batches), span):
                merged = merged.unionByName(load_run(batches[start : start + span]))
            write_run(merged, batches)
        temp_tables.append(f"line_run_{uuid.uuid4().hex}")
        location = get_run_path(batches).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE {temp_tables[-1]} (line_hash BINARY, doc_id BIGINT) USING parquet
            CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {n_buckets} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(temp_tables[-1])

    current_range = range(batch_no, batch_no + 1)
    if batch_no and not is_committed(
        spark, get_run_path(range(batch_no - 1, batch_no))
    ):
        raise ValueError(
            f"{index_dir} has no batch {batch_no - 1} in {n_buckets} buckets"
        )
    try:
        if not is_committed(spark, get_run_path(current_range)):
            new_hashes = lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
            for batches in get_active_runs(batch_no, fanout):
                new_hashes = new_hashes.join(
                    load_run(batches).hint("merge"), "line_hash", "left_anti"
                )
            write_run(new_hashes, current_range)
    finally:
        for table in temp_tables:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    return spark.read.schema("line_hash binary, doc_id bigint").parquet(
        get_run_path(current_range)
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Rebuild each text without the lines listed in ``duplicates``."""
    dropped = (
        duplicates.groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line_no").alias("dropped"))
        .checkpoint()
    )
    if fits_broadcast(dropped):
        dropped = F.broadcast(dropped)

    lines = F.col("lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
    )
    is_unchanged = F.col("dropped").isNull()
    cleaned = (
        F.col("doc")
        .withField(
            "text", F.when(is_unchanged, F.col("doc.text")).otherwise(deduped_text)
        )
        .withField("n_lines", F.size(lines).cast("long"))
        .withField(
            "n_dropped",
            F.when(is_unchanged, 0).otherwise(F.size("dropped")).cast("long"),
        )
    )
    return (
        docs.select(
            F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash")
        )
        .join(dropped, ["doc_id", "text_hash"], "left")
        .withColumn("lines", F.split(F.coalesce("doc.text", F.lit("")), "\n"))
        .select(cleaned.alias("doc"))
        .select("doc.*")
    )


def line_dedup_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_chars: int = 10,
    n_batches: int = 4,
) -> DataFrame:
    """Remove boilerplate lines and return each document's line counts and the SHA-256 digest of its cleaned text.

    If ``output_dir`` is set, the cleaned documents are written there as ``line_deduped_documents``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned = dedup_lines(docs, min_chars, n_batches).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    if output_dir:
        cleaned.write.parquet(f"{output_dir}/line_deduped_documents")
        cleaned = spark.read.parquet(f"{output_dir}/line_deduped_documents")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
