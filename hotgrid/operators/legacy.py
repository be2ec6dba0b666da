"""The legacy serving table, stored with 32-bit float cells and counts.

Valid rows have a non-null count and a cell that is a whole number naming a
cell of the grid. Cells and counts are read as whole numbers exactly as
stored: a float above 2^24 has already lost precision, which cannot be
restored, so such rows are flagged with the gap between storable values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID, GridSpec

# Largest count a 32-bit float holds exactly together with all smaller whole numbers.
FLOAT_EXACT_LIMIT = 2**24
FLOAT_MANTISSA_BITS = 24


def is_valid(grid: GridSpec = DEFAULT_GRID) -> Column:
    cell = F.col("cell").cast("double")
    whole = cell == F.floor(cell)
    in_grid = (cell >= 0) & (cell <= float(grid.max_cell)) & grid.is_cell(F.floor(cell))
    count = F.col("count").cast("double")
    finite = ~F.isnan(count) & (F.abs(count) != F.lit(float("inf")))
    return F.coalesce(count.isNotNull() & finite & whole & in_grid, F.lit(False))


def valid_counts(stored: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``(cell INT, count BIGINT)`` from the valid legacy rows."""
    return stored.where(is_valid(grid)).select(
        F.col("cell").cast("double").cast("int").alias("cell"),
        F.col("count").cast("double").cast("bigint").alias("count"),
    )


def invalid_rows(stored: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """The legacy rows that are not valid, unchanged."""
    return stored.where(~is_valid(grid))


def float_spacing(count: Column) -> Column:
    """Gap from a whole number stored as a 32-bit float to the next storable value (1 up to 2^24)."""
    bits = F.length(F.bin(count))
    gap = F.pow(F.lit(2.0), (bits - FLOAT_MANTISSA_BITS).cast("double")).cast("bigint")
    return F.when(bits > FLOAT_MANTISSA_BITS, gap).otherwise(F.lit(1).cast("bigint"))
