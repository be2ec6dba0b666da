"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps;
``run`` writes every stage's result to shared storage and hands it to the next.
The last stage returns the pieces of the packed sequences instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotgrid.llm import decontamination, exact_dedup, packing, quality, simhash_dedup
from hotgrid.llm.tables import read_columns
from hotgrid.sources.storage import saved
from hotgrid.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_columns(spark, folder, "labels", "doc_id", "quality")
    network = quality.trained_on(read_columns(spark, folder, "documents", "doc_id", "text"), labels)
    return quality.keep_good(docs, network)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies: shingles of four words, up to four differing bits."""
    return simhash_dedup.drop_near_duplicates(docs, words=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark passages don't contaminate."""
    return decontamination.drop_contaminated(docs, read_columns(spark, folder, "benchmark", "item_id", "text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of up to 2048 tokens, with their ids."""
    return packing.pack(docs, packing.read_vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
