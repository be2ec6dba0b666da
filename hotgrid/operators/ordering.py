"""Order-dependent computations that never put a whole group into one task.

Numbering the rows of a group in order, or carrying a running maximum along
it, is usually written as a window partitioned by the group. When one group
holds a third of all rows (a hot cell, a busy topic partition), that window
runs in one task. These helpers split the order instead:

1. range-partition the rows on the full sort order into blocks, so every
   block holds a contiguous slice of the order and blocks are ascending;
2. compute the per-group result inside each (block, group) pair, which is
   never larger than one block;
3. compute per-(block, group) totals, take their prefix over earlier blocks
   (a table of blocks x groups rows), and join it back.

Range bounds come from sampling, and two executions of the same exchange may
sample different bounds, so the block assignment is written once with a
reliable ``checkpoint()`` (in the folder the session names in
``spark.checkpoint.dir``) and both the per-block results and the per-block
totals read that same copy; it also survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.sources.storage import ensure_checkpoint_dir

BLOCK = "_block"


def _blocks(df: DataFrame, order: list[str], blocks: int | None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order]).withColumn(
        BLOCK, F.spark_partition_id()
    )
    return ranged.checkpoint(eager=True)


def _order_cols(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def number_in_order(
    df: DataFrame, group: list[str], order: list[str], name: str = "number", blocks: int | None = None
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each group, following ``order`` (a total order).

    With an empty ``group`` the whole table is numbered.
    """
    ranged = _blocks(df, order, blocks)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(BLOCK, *group).orderBy(*_order_cols(order)))
    )
    sizes = ranged.groupBy(BLOCK, *group).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(BLOCK, *group, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [BLOCK, *group])
    return joined.withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        BLOCK, "_local", "_offset"
    )


def prior_max(
    df: DataFrame, group: list[str], order: list[str], value: str, name: str, blocks: int | None = None
) -> DataFrame:
    """Add ``name``: the largest ``value`` among earlier rows of the same group (null for the first)."""
    ranged = _blocks(df, [*group, *order], blocks)
    earlier = Window.partitionBy(BLOCK, *group).orderBy(*_order_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_max", F.max(value).over(earlier))
    block_max = ranged.groupBy(BLOCK, *group).agg(F.max(value).alias("_block_max"))
    before = Window.partitionBy(*group).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(BLOCK, *group, F.max("_block_max").over(before).alias("_carried"))
    joined = local.join(carried, [BLOCK, *group])
    return joined.withColumn(name, F.greatest("_local_max", "_carried")).drop(BLOCK, "_local_max", "_carried")
