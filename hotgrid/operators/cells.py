"""Binning into map cells, counting per cell, and the marker table.

Counts are plain ``groupBy(...).count()``: a partial hash aggregate runs
before the exchange, so a cell holding a third of all messages costs one
row per task in the shuffle, not one row per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID, GridSpec

# The notebook's marker scale: area = share * 2000, drawn size = area * 40.
AREA_SCALE = 2000.0
MARKER_SCALE = 40.0
# Cells per side of a coarse block.
BLOCK_SIDE = 10


def with_cell(df: DataFrame, grid: GridSpec = DEFAULT_GRID, x: str = "x", y: str = "y", name: str = "cell") -> DataFrame:
    """Add the INT index of the nearest cell centre."""
    return grid.with_cell(df, x, y, name)


def cell_counts(cells: DataFrame, key: list[str] | str = "cell") -> DataFrame:
    """``(key..., count BIGINT)``: rows per key; keys without rows are absent."""
    key = [key] if isinstance(key, str) else key
    return cells.groupBy(*key).agg(F.count(F.lit(1)).alias("count"))


def total_of(counts: DataFrame, column: str = "count") -> Column:
    """Scalar subquery: the sum of ``column``, 0 for an empty table."""
    return counts.agg(F.coalesce(F.sum(column), F.lit(0)).cast("bigint")).scalar()


def with_share(counts: DataFrame, total: Column, column: str = "count") -> DataFrame:
    """Add ``share = count / total``; null when the total is 0."""
    return counts.withColumn("share", F.try_divide(F.col(column).cast("double"), total.cast("double")))


def markers(counts: DataFrame, grid: GridSpec = DEFAULT_GRID, total: Column | None = None) -> DataFrame:
    """Map markers from ``(cell, count)``: centre, share, area and drawn size.

    ``share`` is over ``total`` when given, else over the sum of the counts
    (taken once as a scalar subquery; no window over a single partition).
    """
    total = total if total is not None else total_of(counts)
    shared = with_share(counts, total)
    area = F.col("share") * F.lit(AREA_SCALE)
    return shared.select(
        F.col("cell").cast("int").alias("cell"),
        F.col("count").cast("bigint").alias("count"),
        grid.centre_x("cell").alias("x"),
        grid.centre_y("cell").alias("y"),
        "share",
        area.alias("area"),
        (area * F.lit(MARKER_SCALE)).alias("marker_size"),
    )


def block_of(cell: Column, grid: GridSpec = DEFAULT_GRID, side: int = BLOCK_SIDE) -> Column:
    """Coarse block of a cell: ``side x side`` lattice cells per block; the extra cell is a block of its own."""
    per_row = grid.columns // side
    lattice = F.floor(F.floor(cell / grid.columns) / side) * per_row + F.floor((cell % grid.columns) / side)
    own = (grid.columns // side) * (grid.rows // side)
    if grid.extra is None:
        return lattice.cast("int")
    return F.when(cell == grid.extra.index, F.lit(own)).otherwise(lattice).cast("int")


def coarse_counts(counts: DataFrame, grid: GridSpec = DEFAULT_GRID, side: int = BLOCK_SIDE) -> DataFrame:
    """``(block, count, cells)``: per-cell counts rolled up into blocks of cells."""
    return (
        counts.withColumn("block", block_of(F.col("cell"), grid, side))
        .groupBy("block")
        .agg(F.sum("count").cast("bigint").alias("count"), F.count(F.lit(1)).cast("int").alias("cells"))
    )


def neighbourhood_sums(counts: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``(cell, count, area_count)``: each cell's count and the sum over its neighbours.

    Each cell sends its count to every neighbour (at most nine plus the extra
    cell), then sums arrive by cell: an explode and an equi-aggregation, with
    no self-join over all pairs.
    """
    sent = counts.select(F.explode(grid.neighbours("cell")).alias("cell"), F.col("count").alias("_sent"))
    received = sent.groupBy("cell").agg(F.sum("_sent").cast("bigint").alias("area_count"))
    return counts.select("cell", "count").join(received, "cell", "left").select(
        "cell", "count", F.coalesce("area_count", F.lit(0)).cast("bigint").alias("area_count")
    )


def top_cells(counts: DataFrame, n: int, total: Column) -> DataFrame:
    """The ``n`` cells with the highest count, ranked 1..n, ties to the lower cell, with their share."""
    top = counts.orderBy(F.col("count").desc(), F.col("cell").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("cell").asc())).cast("int"))
    return with_share(ranked, total).select("rank", "cell", "count", "share")
