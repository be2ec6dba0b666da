"""Reading corpus tables and dropping rows from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.sources.storage import saved
from hotgrid.sources.tables import table_path


def read_columns(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<table>.parquet``; the scan reads no others."""
    return spark.read.parquet(table_path(folder, table)).select(*columns)


def without_copies(docs: DataFrame, decided: DataFrame, id_col: str, row: Column) -> DataFrame:
    """``docs`` without later copies, all columns kept.

    ``decided`` has ``_id``, ``_row`` and ``_stays`` of each row in question, repeated as the rows are. ``row`` is the
    hash of id and text that ``_row`` holds, so rows that share an id are told apart; of rows equal in both one stays.
    """
    found = decided.groupBy("_id", "_row").agg(F.bool_or("_stays").alias("_stays"), F.count(F.lit(1)).alias("_times"))
    found = saved(found.where("not _stays or _times > 1"), "copies")

    def same(rows: DataFrame) -> Column:
        return (row == rows["_row"]) & docs[id_col].eqNullSafe(rows["_id"])

    repeated = found.where("_stays")
    rest = docs.join(found, same(found), "left_anti")
    if repeated.isEmpty():
        return rest
    once = docs.join(repeated, same(repeated), "left_semi").withColumn("_row_hash", row).dropDuplicates([id_col, "_row_hash"])
    return rest.unionByName(once.drop("_row_hash"))
