"""Cluster near-duplicate documents by exact Jaccard similarity of their word shingles, using a parity-sketch join.

A *parity sketch* is an array of cells into which the shingle hashes are XORed. A shingle shared by two documents
cancels out, so the Hamming distance of their sketches is at most the size of their symmetric difference. Similar
documents differ in at most ``d`` shingles, where ``d`` depends on their size. By the pigeonhole principle, their
sketches agree on at least one of any ``d + 1`` segments, so an equi-join on segments has no false negatives.

1. Deduplicate identical sets, and prune sets that share too few shingles with the rest of the corpus to have a
   match.
2. Sketch each remaining set once per size band in which it can have a match. Use its ``d + 1`` rarest segments as
   join keys, which keeps empty segments and boilerplate out of the join.
3. Verify candidate pairs in tiles of bounded size: first by the Hamming distance of their bit sketches, then by
   exact set comparison. Each tile emits only a spanning forest, and documents already known to be connected are not
   compared again. This avoids all-pairs comparison within very large clusters of near duplicates.

Shingles are represented by 64-bit hashes and whole sets by 128-bit hashes. Nothing else is approximate.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.partitioning import fits_broadcast, join_lookup, salted_join
from fitloom.llm.text import (
    splitmix64_mix,
    split_words,
    is_run_start,
    get_text_buffers,
    iter_text_slices,
    hash_word_windows,
)
from fitloom.storage import ensure_checkpoint_dir

# Approximate input text size per partition of an intermediate table, and the number of shingle shards per partition.
PARTITION_TEXT_BYTES = 16 * 2**20
SHARDS_PER_PART = 6
MIN_SHARDS = 64
# A tile compares two chunks of about this weight, which bounds its memory use. A document's weight is its shingle
# count plus a constant. Capping the sets per chunk bounds the pairs per tile, so short texts are parallelized too.
CHUNK_WEIGHT = 2**19
DOCUMENT_WEIGHT = 256
MAX_CHUNK_SETS = 256
# If that would leave tasks idle, chunks shrink until every task has a few tiles, but not below MIN_CHUNK_SETS.
TILES_PER_TASK = 4
MIN_CHUNK_SETS = 32

SET_KEY = ["n_shingles", "set_hash", "set_check"]
# A packet holds one slice's serialized records of one type for one shard. Its two header fields take 8 bytes, so even
# with millions of shards, when most packets hold a single shingle, the overhead is less than the 12-byte record.
PACKET_SCHEMA = "shard int, is_documents boolean, records binary"
DOCUMENT_RECORD = np.dtype(
    [(name, np.int64) for name in ("doc_id", *SET_KEY, "n_shared")]
)
SHINGLE_RECORD = np.dtype([("key", np.uint32), ("owner", np.int64)])
# Sentinel used in place of ``set_hash`` for a shingle that occurs in multiple sets within its slice.
NO_OWNER = 0
NEIGHBOURHOOD_KEY = ["leader", "band"]


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Two documents share an edge if their shingle sets have a Jaccard similarity of at least ``min_percent``. Words are
    split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` words is a single shingle. A
    null or blank text has no shingles and matches nothing. Rows that share a ``doc_id`` count as one document,
    represented by their largest set. Rows with a null id are dropped, and other columns are ignored. Texts are never
    truncated, and empty input gives empty output.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Intermediate tables are read many times, so limit their partition count to what the corpus size requires.
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / PARTITION_TEXT_BYTES),
    )
    doc_set_keys, distinct_sets = _deduplicate_sets(texts, shingle_words, n_parts)

    is_candidate = (F.col("n_shingles") > 0) & (
        100 * F.col("n_shared") >= min_percent * F.col("n_shingles")
    )
    candidates = distinct_sets.filter(is_candidate).select(
        F.col("node").alias("doc_id"), "set_hash"
    )
    if fits_broadcast(candidates):
        candidates = F.broadcast(candidates)
    sets = (
        texts.join(candidates, "doc_id")
        .mapInArrow(
            partial(_read_sets, width=shingle_words),
            "node long, n_shingles long, shingles binary",
        )
        .dropDuplicates(["node"])
        .coalesce(n_parts)
        .checkpoint()
    )
    neighbours = _pigeonhole_join(sets, min_percent).coalesce(n_parts).checkpoint()
    chunk_capacity = CHUNK_WEIGHT / (F.pow(2, F.col("band")) + DOCUMENT_WEIGHT)
    chunk_size = F.greatest(F.lit(2), F.least(chunk_capacity, F.lit(MAX_CHUNK_SETS)))
    initial_components = connected_components(
        _find_initial_edges(neighbours, sets, chunk_size, min_percent, n_parts), n_parts
    )
    remaining_edges = _find_remaining_edges(
        neighbours, sets, initial_components, chunk_size, min_percent, n_parts
    )
    components = connected_components(
        initial_components.union(remaining_edges), n_parts
    )

    labels = distinct_sets.join(components, "node", "left").filter(
        (F.col("n_docs") > 1) | F.col("root").isNotNull()
    )
    labels = labels.filter(F.col("n_shingles") > 0).select(
        *SET_KEY, F.coalesce("root", "node").alias("root")
    )
    return join_lookup(
        doc_set_keys, labels.coalesce(n_parts).checkpoint(), SET_KEY, "doc_id", "left"
    ).select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest ``doc_id`` in each ``jaccard_components`` cluster.

    Texts without words are kept, and rows with a null id are dropped. Ties between rows that share an id are broken
    by text hash. Empty input gives empty output.
    """
    components = jaccard_components(docs, shingle_words, min_percent)
    ids_to_drop = (
        components.filter(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
        .checkpoint()
    )
    if fits_broadcast(ids_to_drop):
        ids_to_drop = F.broadcast(ids_to_drop)
    docs = docs.filter(F.col("doc_id").isNotNull())
    canonical_docs = docs.join(ids_to_drop, "doc_id", "left_anti").select(
        F.struct(docs["*"]).alias("doc"), "doc_id"
    )

    # Finding duplicate ids does not read the text column, and only rows with those ids need to be grouped.
    duplicate_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select("doc_id")
        .checkpoint()
    )
    if duplicate_ids.isEmpty():
        return canonical_docs.select("doc.*")
    if fits_broadcast(duplicate_ids):
        duplicate_ids = F.broadcast(duplicate_ids)
    deduped_by_id = (
        canonical_docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by("doc", F.xxhash64("doc.text")).alias("doc"))
    )
    return (
        canonical_docs.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduped_by_id)
        .select("doc.*")
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    hashes, is_full_window = hash_word_windows(words, width)
    is_shingle = is_full_window | is_run_start(words.text_no)
    hashes, bounds = hashes[is_shingle], np.searchsorted(
        words.text_no[is_shingle], np.arange(len(texts) + 1)
    )
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(bounds))
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def _fingerprint_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's 128-bit hash as two rows of 64-bit halves: ``set_hash`` and ``set_check``."""
    digests = b"".join(xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets)
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _deduplicate_sets(
    texts: DataFrame, width: int, n_parts: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set key, and the distinct shingle sets.

    Each distinct set has ``node``, its smallest ``doc_id``, and ``n_shared``, an upper bound on the number of its
    shingles that occur in any other set.
    """
    n_shards = max(MIN_SHARDS, SHARDS_PER_PART * n_parts)
    shared_counts = (
        texts.mapInArrow(
            partial(_shard_shingles, width=width, n_shards=n_shards), PACKET_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(
            _count_shared_shingles,
            "doc_id long, n_shingles long, set_hash long, set_check long, n_shared long",
        )
        .groupBy("doc_id", *SET_KEY)
        .agg(F.sum("n_shared").alias("n_shared"))
        .coalesce(n_parts)
        .checkpoint()
    )
    doc_set_keys = (
        shared_counts.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.struct(*SET_KEY)).alias("largest"))
        .select("doc_id", "largest.*")
    )
    distinct_sets = (
        doc_set_keys.groupBy(*SET_KEY)
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("n_docs"))
        .join(
            shared_counts.groupBy("set_hash").agg(F.sum("n_shared").alias("n_shared")),
            "set_hash",
        )
    )
    return doc_set_keys, distinct_sets.coalesce(n_parts).checkpoint()


def _shard_shingles(
    batches: Iterator[pa.RecordBatch], width: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition each slice's document metadata and distinct shingles (as 32-bit keys) into shards.

    A shingle that occurs in multiple sets of a slice is counted map-side and emitted once, to avoid shard skew.
    """
    for batch in iter_text_slices(batches):
        sets = build_shingle_sets(batch["text"], width)
        sizes = np.array([len(shingles) for shingles in sets])
        set_hash, set_check = _fingerprint_sets(sets)
        _, distinct_rows = np.unique(set_hash, return_index=True)
        shingles = np.concatenate([sets[row] for row in distinct_rows])
        row_indices = np.repeat(distinct_rows, sizes[distinct_rows])

        sorted_shingles = np.sort(shingles)
        shared = sorted_shingles[~is_run_start(sorted_shingles)]
        shared = shared[is_run_start(shared)]
        is_shared = pc.is_in(shingles, pa.array(shared)).to_numpy(zero_copy_only=False)
        unshared = shingles[~is_shared]
        owners = set_hash[row_indices[~is_shared]]

        doc_ids = batch["doc_id"].to_numpy()
        n_shared = np.bincount(row_indices[is_shared], minlength=len(batch))
        documents = np.rec.fromarrays(
            [doc_ids, sizes, set_hash, set_check, n_shared], DOCUMENT_RECORD
        )
        yield _serialize_by_shard(
            documents, splitmix64_mix(doc_ids.view(np.uint64)), n_shards
        )

        keys = np.concatenate([unshared, shared])
        owners = np.concatenate([owners, np.full(len(shared), NO_OWNER)])
        yield _serialize_by_shard(
            np.rec.fromarrays([keys.astype(np.uint32), owners], SHINGLE_RECORD),
            keys >> 32,
            n_shards,
        )


def _serialize_by_shard(
    records: np.ndarray, hashes: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Hash-partition the records and serialize them into one packet per shard."""
    shards = (hashes % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    starts = np.flatnonzero(is_run_start(shards[order]))
    offsets = (np.append(starts, len(order)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.take(order).tobytes())]
    columns = [
        shards[order[starts]].astype(np.int32),
        np.full(len(starts), records.dtype == DOCUMENT_RECORD),
        pa.Array.from_buffers(pa.binary(), len(starts), buffers),
    ]
    return pa.record_batch(columns, ["shard", "is_documents", "records"])


def _count_shared_shingles(shard: pa.Table) -> pa.Table:
    """Count each set's keys in this shard that also occur in another set. Document records pass through."""
    documents, shingles = (
        get_text_buffers(shard["records"].filter(mask).combine_chunks())[0].view(dtype)
        for mask, dtype in zip(
            (shard["is_documents"], pc.invert(shard["is_documents"])),
            (DOCUMENT_RECORD, SHINGLE_RECORD),
        )
    )
    documents = pa.table(
        {name: documents[name].copy() for name in DOCUMENT_RECORD.names}
    )
    has_owner = shingles["owner"] != NO_OWNER
    keys = shingles["key"][has_owner]
    owners = shingles["owner"][has_owner]
    shared = shingles["key"][~has_owner]
    sorted_keys = np.sort(keys)
    duplicate_keys = np.concatenate([sorted_keys[~is_run_start(sorted_keys)], shared])
    indices = np.flatnonzero(
        pc.is_in(keys, pa.array(duplicate_keys)).to_numpy(zero_copy_only=False)
    )
    indices = indices[np.lexsort((owners[indices], keys[indices]))]
    # Deduplicate (key, owner) pairs so that a set appearing in multiple slices is counted once.
    indices = indices[is_run_start(keys[indices]) | is_run_start(owners[indices])]
    keys, owners = keys[indices], owners[indices]
    shared = np.concatenate([keys[~is_run_start(keys)], shared])
    counts = pc.value_counts(pa.array(owners).filter(pc.is_in(keys, pa.array(shared))))
    counts = pa.table(
        {"set_hash": counts.field("values"), "n_shared": counts.field("counts")}
    )
    return pa.concat_tables([documents, counts], promote_options="default")


def _read_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shingle set of each row whose fingerprint matches its ``set_hash`` column."""
    for batch in iter_text_slices(batches):
        sets = build_shingle_sets(batch["text"], width)
        columns = {
            "node": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "shingles": [shingles.tobytes() for shingles in sets],
        }
        yield pa.record_batch(columns).filter(
            _fingerprint_sets(sets)[0] == batch["set_hash"].to_numpy()
        )


def _sketch_segments(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Sketch each set as 64-bit segments, for its own size band and for each band that could hold a smaller match.

    Band ``b`` covers sizes below ``2 ** b``, and a pair is joined in the band of its smaller set. A sketch has 1.5
    times as many segments as the pigeonhole principle requires, and ``n_spare`` of them can be excluded from the join.
    """
    for batch in batches:
        for start in range(0, len(batch), 256):
            sketches = {"node": [], "band": [], "n_spare": [], "segments": []}
            for row in batch.slice(start, 256).to_pylist():
                shingles = np.frombuffer(row["shingles"], np.uint64)
                min_match_size = -(-len(shingles) * min_percent // 100)
                for band in range(
                    min_match_size.bit_length(), len(shingles).bit_length() + 1
                ):
                    n_segments = (
                        3 * (2**band * (100 - min_percent) // min_percent + 2) // 2
                    )
                    max_distance = (
                        min(len(shingles), 2**band) * (100 - min_percent) // min_percent
                    )
                    # Seed each segment with a distinct value, so equal values imply the same band and position.
                    segments = splitmix64_mix(
                        np.arange(n_segments, dtype=np.uint64) + (band << 48)
                    )
                    np.bitwise_xor.at(
                        segments, (shingles % n_segments).astype(np.intp), shingles
                    )
                    sketches["node"].append(row["node"])
                    sketches["band"].append(band)
                    sketches["n_spare"].append(n_segments - max_distance - 1)
                    sketches["segments"].append(segments.view(np.int64))
            yield pa.record_batch(sketches)


def _pigeonhole_join(sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign sets to neighbourhoods (candidate blocks) such that every similar pair shares at least one.

    Uses prefix filtering: all sets rank their segments in the same global frequency order and drop the ``n_spare``
    most frequent. Two similar sets then both keep the rarest segment on which they agree. Near duplicates agree on
    many segments, so all segments with the same ``leader`` (the smallest node containing them) form one neighbourhood.
    """
    segments = (
        sets.select("node", "shingles")
        .mapInArrow(
            partial(_sketch_segments, min_percent=min_percent),
            "node long, band long, n_spare long, segments array<long>",
        )
        .select("node", "band", "n_spare", F.explode("segments").alias("segment"))
    )
    shared_segments = (
        segments.groupBy("segment")
        .agg(F.count("*").alias("n_holders"), F.min("node").alias("leader"))
        .filter(F.col("n_holders") > 1)
    )
    frequency_window = Window.partitionBy("node", "band").orderBy(
        F.desc("n_holders"), "leader"
    )
    return (
        salted_join(segments, shared_segments.hint("merge"), ["segment"], "node")
        .groupBy("node", "band", "n_spare", "n_holders", "leader")
        .count()
        .withColumn("n_so_far", F.sum("count").over(frequency_window))
        .filter(F.col("n_so_far") > F.col("n_spare"))
        .select(*NEIGHBOURHOOD_KEY, "node")
        .distinct()
    )


def _find_initial_edges(
    neighbours: DataFrame,
    sets: DataFrame,
    chunk_size: Column,
    min_percent: int,
    n_parts: int,
) -> DataFrame:
    """Connect most of each cluster in linear time by comparing each set only within its first neighbourhood.

    Oversized neighbourhoods are split into chunks. Each set is hashed to two, which connects a large cluster's chunks.
    """
    assignments = (
        neighbours.groupBy("node")
        .agg(F.min(F.struct(*NEIGHBOURHOOD_KEY)).alias("home"))
        .select("node", "home.*")
    )
    oversized = (
        assignments.groupBy(*NEIGHBOURHOOD_KEY)
        .count()
        .filter(F.col("count") > chunk_size)
        .coalesce(n_parts)
        .checkpoint()
    )
    n_chunks = F.coalesce(F.ceil(2 * F.col("count") / chunk_size), F.lit(1))
    chunk_ids = F.array_distinct(
        F.array(*(F.pmod(F.xxhash64("node", F.lit(salt)), n_chunks) for salt in (0, 1)))
    )
    return (
        join_lookup(assignments, oversized, NEIGHBOURHOOD_KEY, "node", "left")
        .join(sets, "node")
        .select(
            *NEIGHBOURHOOD_KEY,
            F.col("node").alias("root"),
            "shingles",
            F.explode(chunk_ids).alias("chunk"),
        )
        .withColumns({"first_chunk": F.col("chunk"), "second_chunk": F.col("chunk")})
        .groupBy(*NEIGHBOURHOOD_KEY, "chunk")
        .applyInArrow(
            lambda tile: _verify_tile(tile, min_percent), "node long, root long"
        )
    )


def _find_remaining_edges(
    neighbours: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    chunk_size: Column,
    min_percent: int,
    n_parts: int,
) -> DataFrame:
    """Compare all neighbours that are still in different ``components``, so no edge that merges two is missed.

    Sets in a neighbourhood's largest (*main*) component are not compared with each other. A large cluster is the main
    component of many neighbourhoods that mostly overlap. These are pooled if that replicates fewer sets.
    """
    with_roots = neighbours.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    unresolved = (
        with_roots.groupBy(*NEIGHBOURHOOD_KEY, "root")
        .count()
        .groupBy(*NEIGHBOURHOOD_KEY)
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("main_root"),
            F.count("*").alias("n_components"),
        )
        .filter(F.col("n_components") > 1)
        .coalesce(n_parts)
        .checkpoint()
    )
    members = (
        join_lookup(
            with_roots, unresolved.drop("n_components"), NEIGHBOURHOOD_KEY, "node"
        )
        .withColumn("is_pooled", F.explode(F.lit([False, True])))
        .withColumn(
            "leader",
            F.when(F.col("is_pooled"), F.col("main_root")).otherwise(F.col("leader")),
        )
        .distinct()
        .coalesce(n_parts)
        .checkpoint()
    )

    group_keys = [*NEIGHBOURHOOD_KEY, "main_root", "is_pooled"]
    in_main = F.col("root") == F.col("main_root")
    n_main = F.col("n_main")
    n_other = F.col("n_other")
    sizes = members.groupBy(*group_keys).agg(
        F.count_if(in_main).alias("n_main"), F.count_if(~in_main).alias("n_other")
    )
    replication_cost = (n_main + n_other).cast("double") * F.ceil(n_other / chunk_size)
    pooling_savings = F.sum(
        F.when(F.col("is_pooled"), -1).otherwise(1) * replication_cost
    )
    pooling_plan = sizes.groupBy("main_root", "band").agg(
        (pooling_savings > 0).alias("is_pooled")
    )
    sizes = (
        sizes.join(pooling_plan, ["main_root", "band", "is_pooled"], "left_semi")
        .coalesce(n_parts)
        .checkpoint()
    )

    n_pairs = sizes.agg(F.sum(n_other * (n_main + n_other / 2))).first()[0] or 0
    n_tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_size = F.least(chunk_size, F.lit(choose_chunk_size(n_pairs, n_tasks)))
    chunk_counts = sizes.withColumns(
        {name: F.ceil(F.col(name) / chunk_size) for name in ("n_main", "n_other")}
    )

    # The main component's chunks are numbered last and are never paired with each other.
    chunk = F.when(in_main, n_other + F.pmod(F.xxhash64("node"), n_main)).otherwise(
        F.pmod(F.xxhash64("node"), n_other)
    )
    partner_chunks = F.sequence(
        F.lit(0), F.when(in_main, n_other).otherwise(n_other + n_main) - 1
    )
    return (
        join_lookup(members, chunk_counts, group_keys, "node")
        .join(sets, "node")
        .select(
            *group_keys,
            "root",
            "shingles",
            chunk.alias("chunk"),
            F.explode(partner_chunks).alias("partner"),
        )
        .withColumns(
            {
                "first_chunk": F.least("chunk", "partner"),
                "second_chunk": F.greatest("chunk", "partner"),
            }
        )
        .groupBy(*group_keys, "first_chunk", "second_chunk")
        .applyInArrow(
            lambda tile: _verify_tile(tile, min_percent), "node long, root long"
        )
    )


def choose_chunk_size(n_pairs: float, n_tasks: int) -> int:
    """Return the number of sets per chunk that distributes the candidate pairs evenly across tasks."""
    return min(
        max(math.isqrt(int(n_pairs / (TILES_PER_TASK * n_tasks))), MIN_CHUNK_SETS),
        MAX_CHUNK_SETS,
    )


def build_parity_sketches(sets: list[np.ndarray], n_words: int) -> np.ndarray:
    """Build a parity sketch of ``n_words`` 64-bit words for each set, in which every shingle flips one bit."""
    sketches = np.zeros((len(sets), n_words), np.uint64)
    for sketch, shingles in zip(sketches, sets):
        np.bitwise_xor.at(
            sketch,
            (shingles % n_words).astype(np.intp),
            np.uint64(1) << (shingles >> 58),
        )
    return sketches


def _verify_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Compare a tile's first chunk with its second (or with itself) and return edges that merge matching components."""
    tile = tile.sort_by("chunk")
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = build_parity_sketches(sets, int(sizes.max()) // 16 + 1)
    chunks = tile["chunk"].to_numpy()
    second_chunk_rows = np.flatnonzero(chunks == tile["second_chunk"][0].as_py())
    old_roots = tile["root"].to_numpy()
    roots = old_roots.copy()

    for row in np.flatnonzero(chunks == tile["first_chunk"][0].as_py()):
        candidates = second_chunk_rows[
            (second_chunk_rows > row) & (roots[second_chunk_rows] != roots[row])
        ]
        hamming = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        min_distance = np.maximum(hamming, np.abs(sizes[candidates] - sizes[row]))
        may_match = (100 + min_percent) * min_distance <= (100 - min_percent) * (
            sizes[candidates] + sizes[row]
        )
        for candidate in candidates[may_match]:
            if roots[candidate] != roots[row]:
                indices = np.searchsorted(sets[candidate], sets[row])
                n_common = np.count_nonzero(
                    sets[candidate].take(indices, mode="clip") == sets[row]
                )
                if 100 * n_common >= min_percent * (
                    sizes[row] + sizes[candidate] - n_common
                ):
                    min_root, max_root = sorted((roots[row], roots[candidate]))
                    roots[roots == max_root] = min_root

    nodes, rows = np.unique(old_roots, return_index=True)
    return pa.table({"node": nodes, "root": roots[rows]}).filter(nodes != roots[rows])


def connected_components(edges: DataFrame, n_parts: int) -> DataFrame:
    """Reduce edges from a ``node`` to a smaller ``root`` to one edge from each node to its component's smallest node.

    In each iteration, a node's edge to its parent (its smallest neighbour) is redirected to its grandparent (pointer
    jumping). Its other edges are reattached to the parents of their endpoints. Path lengths halve in every iteration.
    The edges are kept in at most ``n_parts`` partitions.
    """
    edges = edges.distinct().coalesce(n_parts).checkpoint()
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        root_parents = parents.select(
            F.col("node").alias("root"), F.col("parent").alias("onward")
        )
        is_parent_edge = F.col("root") == F.col("parent")
        endpoints = F.when(is_parent_edge, F.col("node")).otherwise(
            F.col("parent")
        ), F.coalesce("onward", "root")
        observation = Observation()
        edges = (
            salted_join(edges, root_parents, ["root"], "node", "left")
            .coalesce(n_parts)
            .join(parents, "node")
            .coalesce(n_parts)
            .select(
                F.greatest(*endpoints).alias("node"),
                F.least(*endpoints).alias("root"),
                (~is_parent_edge | F.col("onward").isNotNull()).alias("moved"),
            )
            .groupBy("node", "root")
            .agg(F.bool_or("moved").alias("moved"))
            .observe(observation, F.count_if("moved").alias("n_moved"))
            .filter(F.col("node") != F.col("root"))
            .drop("moved")
            .coalesce(n_parts)
            .checkpoint()
        )
        if not observation.get["n_moved"]:
            return edges


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shingle_words: int = 5,
    min_percent: int = 75,
) -> DataFrame:
    """Label every document with the smallest id in its cluster of exact and near duplicates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = jaccard_components(docs, shingle_words, min_percent)
    if output_dir:
        groups.write.parquet(f"{output_dir}/near_duplicate_groups")
    return groups
