"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are compared byte by byte, not by digest. The first digit of a text is
its length with its leading bytes; rows that share it with no other row are
unique and drop out. The groups that remain are split by the next run of
bytes, then the next, each run longer than the last, until every text of a
group has ended: its members are equal. One split is a grouped count (combined
before its shuffle, so thousands of copies cost one row per task) and an
equi-join that gives each row the group it falls in, which adaptive execution
can divide when a group is large. No group is ever gathered in one place.

White space is normalised first: each run of blanks, tabs, line breaks,
vertical tabs and form feeds counts as one space. A null text is empty, and
all empty texts are equal. Of equal texts the row with the smallest id stays;
an id is the identity of a row, so rows that repeat both id and text all carry
the same values. Null ids are never the smallest unless a group has no others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.tables import read_columns, without_copies
from hotgrid.sources.storage import saved

# Bytes in the first digit, the factor by which digits grow, and their bound.
FIRST_DIGIT = 64
DIGIT_GROWTH = 32
LONGEST_DIGIT = 1 << 20

# Runs of white space other than a single space, which needs no change.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalized_bytes(text: Column) -> Column:
    """The text in UTF-8 with every run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ").cast("binary")


def _split(rows: DataFrame, width: int) -> DataFrame:
    """Split groups by their next ``width`` bytes and keep those with two rows or more."""
    digit = F.substring("_rest", 1, width)
    rows = rows.select("_id", "_row", "_group", digit.alias("_digit"), "_rest")
    groups = saved(
        rows.groupBy("_group", "_digit")
        .agg(
            F.min("_id").alias("_keep"),
            F.count(F.lit(1)).alias("_size"),
            F.struct(F.min("_id").alias("id"), F.min("_row").alias("n")).alias("_next"),
        )
        .where("_size > 1"),
        "radix-groups",
    )
    # Groups grow with the corpus, so they are never sent whole to every task.
    return rows.join(groups.hint("merge"), ["_group", "_digit"]).select(
        "_id", "_row", "_keep", "_size", F.col("_next").alias("_group"), F.expr(f"substring(_rest, {width + 1})").alias("_rest")
    )


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(_id, _row, _keep, _size)`` for every row whose text occurs more than once.

    ``_row`` hashes id and text, to tell apart rows that share an id. A group
    is named by its smallest id and ``_row``, and by its texts' length before
    the first split.
    """
    text = docs.select(F.col(id_col).alias("_id"), normalized_bytes(F.col(text_col)).alias("_rest"))
    same_length = F.struct(F.lit(None).cast(text.schema["_id"].dataType).alias("id"), F.length("_rest").cast("bigint").alias("n"))
    rows = text.select("_id", F.xxhash64("_id", "_rest").alias("_row"), same_length.alias("_group"), "_rest")
    width, ended = FIRST_DIGIT, []
    while True:
        rows = saved(_split(rows, width), "radix-split")
        ended.append(rows.where(F.length("_rest") == 0).select("_id", "_row", "_keep", "_size"))
        rows = rows.where(F.length("_rest") > 0)
        if rows.isEmpty():
            return reduce(DataFrame.unionAll, ended)
        width = min(width * DIGIT_GROWTH, LONGEST_DIGIT)


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    groups = duplicate_groups(docs, id_col, text_col).dropDuplicates(["_id", "_row"])
    text = docs.select(F.col(id_col).alias(id_col), normalized_bytes(F.col(text_col)).alias("_text"))
    rows = text.select(id_col, F.xxhash64(id_col, "_text").alias("_row"), F.sha2("_text", 256).alias("text_sha256"))
    same = (rows["_row"] == groups["_row"]) & rows[id_col].eqNullSafe(groups["_id"])
    return rows.join(groups, same, "left").select(
        id_col,
        F.when(F.col("_size").isNull(), F.col(id_col)).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.col("_size").isNull() | F.col(id_col).eqNullSafe(F.col("_keep"))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without later copies, all columns kept."""
    groups = duplicate_groups(docs, id_col, text_col).select("_id", "_row", F.col("_id").eqNullSafe(F.col("_keep")).alias("_stays"))
    return without_copies(docs, groups, id_col, F.xxhash64(docs[id_col], normalized_bytes(docs[text_col])))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Mark every row of ``documents`` as kept or as a copy of the row that stays."""
    return mark_duplicates(read_columns(spark, folder, "documents", "doc_id", "text"))
