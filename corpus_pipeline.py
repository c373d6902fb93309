"""The training-text pipeline: from raw documents to packed sequences.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it
kept, and returns documents with the same columns; the last returns the packed
pieces. Between two stages the documents are stored as Parquet in the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.llm import ngram_join, packing, personal_data, quality, templates
from wattline.llm.tables import freeze
from wattline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return templates.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal_data.redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark),
    ("personal_data", redact_personal),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = freeze(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
