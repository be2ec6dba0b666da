"""Reading a folder of tables into the inputs the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotgrid.operators.matching import InlineMatcher, IndexedMatcher, matcher_for
from hotgrid.sources.tables import read_table, spread


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The landed message topic, spread over the cluster's cores when it arrives in few splits."""
    return spread(read_table(spark, folder, "wire_records"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The watch list."""
    return read_table(spark, folder, "watch_phrases")


def matcher(spark: SparkSession, folder: str) -> InlineMatcher | IndexedMatcher:
    """The watch list ready for matching, inline when within its size bound."""
    return matcher_for(phrases(spark, folder))
