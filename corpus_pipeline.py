"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Quality filtering runs first so that deduplication never retains a low-quality document's copy over a good one. Line
deduplication and near-duplicate removal follow. Source weights are computed on the remaining documents, and the
resulting mix is tokenized and packed.

Each stage writes Parquet that the next stage reads. Losing an executor therefore recomputes only part of one stage,
and an interrupted run resumes after its last completed stage when given the same output directory.

Every stage processes texts of any length without truncation, drops all input columns other than ``DOCUMENT_COLUMNS``
regardless of their names, and returns an empty table for empty input.
"""

import argparse
import os
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import fitloom
from fitloom.functions.partitioning import fits_broadcast
from fitloom.llm.line_dedup import dedup_lines
from fitloom.llm.mixing import mix_documents
from fitloom.llm.near_duplicates import drop_near_duplicates, jaccard_components
from fitloom.llm.packing import build_sequences, tokenize_pieces
from fitloom.llm.quality import fit_quality_model, apply_quality_model
from fitloom.storage import new_run_dir, read_or_build_table

# Pickle the package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(fitloom)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the forest classifier, including all null and empty texts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    forest, threshold = fit_quality_model(docs, labels)
    return (
        apply_quality_model(docs, forest, threshold)
        .filter(F.col("kept"))
        .select(*DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line only in the first document containing it. All rows are retained, even with null or empty text."""
    return (
        dedup_lines(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Null ids are dropped; texts that originally had no words are retained.

    Line deduplication removes exactly the lines that identify a document as a duplicate. Documents are therefore
    deduplicated first on their original text in ``sf_dir``, looked up by id, and then again on their current text.
    """
    raw_docs = _join_on_doc_id(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        docs.select("doc_id"),
        "left_semi",
    )
    duplicates = jaccard_components(raw_docs).filter(
        F.col("doc_id") != F.col("component_id")
    )
    deduped = _join_on_doc_id(
        docs.select(*DOCUMENT_COLUMNS),
        duplicates.select("doc_id").checkpoint(),
        "left_anti",
    )
    return drop_near_duplicates(deduped)


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(F.broadcast(ids) if fits_broadcast(ids) else ids, "doc_id", how)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, under the same id, to meet its source's target. Drop texts without words."""
    return mix_documents(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequences: ``sequence_id``, token ``ids`` and the document ``pieces`` they contain.

    Null text is treated as empty, and duplicate rows are packed independently.
    """
    return build_sequences(
        tokenize_pieces(
            docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write each result under ``output_dir`` and return the last."""
    output_dir = output_dir or new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = read_or_build_table(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="the folder that gets one table for each stage"
    )
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(session, arguments.data_dir, arguments.output_dir)
