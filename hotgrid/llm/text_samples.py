"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str | Column, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``: a stable split of rows into folds."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.pmod(F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> pd.DataFrame:
    """Up to ``limit`` labelled texts as ``text, label``, half of each label where there are enough.

    Ids are drawn by their hash, so the choice doesn't depend on row order.
    Labels other than 0 and 1, unlabelled rows and null texts are left out.
    """
    chosen = [
        labels.where(F.col(label_col) == value)
        .select(F.col(id_col).alias("_labelled"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("_labelled"), "_labelled")
        .limit(limit // 2)
        for value in (0, 1)
    ]
    # At most ``limit`` rows of two numbers: small enough to send to every task of the scan.
    keys = F.broadcast(chosen[0].unionAll(chosen[1]).distinct())
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(keys, F.col("_id") == F.col("_labelled"))
    rows = texts.where("text is not null").select("_id", "text", "label").toPandas()
    return rows.sort_values(["_id", "text", "label"], ignore_index=True)[["text", "label"]]
