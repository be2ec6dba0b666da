"""Nearest-cell lookup against a search over all centres in exact arithmetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID, FINE_GRID, PLAIN_GRID


def _cells(spark, grid, points):
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "id INT, x DOUBLE, y DOUBLE")
    return [r.cell for r in grid.with_cell(df).orderBy("id").collect()]


def _centres(grid):
    out = []
    for i in range(grid.lattice_cells):
        cx = Fraction(grid.step_x) * (i % grid.columns) + Fraction(grid.step_x) / 2
        cy = Fraction(grid.step_y) * (i // grid.columns) + Fraction(grid.step_y) / 2
        out.append((i, cx, cy))
    if grid.extra is not None:
        out.append((grid.extra.index, Fraction(grid.extra.x), Fraction(grid.extra.y)))
    ids = np.array([c[0] for c in out])
    return ids, np.array([float(c[1]) for c in out]), np.array([float(c[2]) for c in out]), [(c[1], c[2]) for c in out]


def brute_force(grid, x, y, centres):
    """Nearest centre by exact distance over the decimals as written; ties to the lower index.

    Every centre is scored in floating point; those within rounding of the
    best are then compared exactly.
    """
    ids, cx, cy, exact = centres
    d = (cx - x) ** 2 + (cy - y) ** 2
    best = d.min()
    near = np.nonzero(d <= best + 1e-6 * (1 + best))[0]
    px, py = Fraction(repr(x)), Fraction(repr(y))
    return min((((exact[k][0] - px) ** 2 + (exact[k][1] - py) ** 2, int(ids[k])) for k in near))[1]


def test_default_grid_cases(spark):
    cases = [
        ((17, 12), 0),
        ((0, 0), 0),
        ((34, 24), 0),
        ((34.5, 24), 1),
        ((34, 24.5), 100),
        ((1932.9, 988), 4156),
        ((-50, -50), 0),
        ((3479, 12), 99),
        ((3480, 2470), 9999),
        ((17, 2400), 9900),
        ((17, 2400.5), 10000),
        ((75, 2470), 10000),
        ((76, 2470), 9902),
        ((float("nan"), 500), 0),
        ((float("inf"), 500), 0),
        ((500, float("-inf")), 0),
    ]
    assert _cells(spark, DEFAULT_GRID, [p for p, _ in cases]) == [c for _, c in cases]


def test_null_coordinate_gives_null_cell(spark):
    df = spark.createDataFrame([(1, None, 2.0)], "id INT, x DOUBLE, y DOUBLE")
    assert DEFAULT_GRID.with_cell(df).first().cell is None


def test_plain_and_fine_grid_cases(spark):
    assert _cells(spark, PLAIN_GRID, [(17, 2400.5), (75, 2470), (34, 24)]) == [9900, 9902, 0]
    assert _cells(spark, FINE_GRID, [(34.8, 24.7), (35, 10), (3480, 2470), (17, 2400.5), (104.4, 5)]) == [0, 1, 9999, 9700, 2]


@pytest.mark.parametrize("grid", [DEFAULT_GRID, PLAIN_GRID, FINE_GRID], ids=["default", "plain", "fine"])
def test_centres_map_back_to_their_cells(spark, grid):
    ids = spark.range(grid.max_cell + 1).select(F.col("id").cast("int").alias("cell")).where(grid.is_cell(F.col("cell")))
    placed = ids.select("cell", grid.centre_x("cell").alias("x"), grid.centre_y("cell").alias("y"))
    back = grid.with_cell(placed, name="back")
    assert back.where(F.col("back") != F.col("cell")).count() == 0
    assert back.count() == grid.cell_count


CENTRES = {g: _centres(g) for g in (DEFAULT_GRID, FINE_GRID)}

coords = st.one_of(
    st.floats(min_value=-200, max_value=3700, allow_nan=False),
    st.integers(min_value=-10, max_value=145).map(lambda k: k * 24.0),
    st.integers(min_value=-10, max_value=145).map(lambda k: k * 34.0),
    st.integers(min_value=-100, max_value=7000).map(lambda k: k / 2),
    st.integers(min_value=0, max_value=1000).map(lambda k: round(k * 34.8, 1)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(coords, coords), min_size=1, max_size=40))
def test_matches_brute_force(spark, points):
    for grid in (DEFAULT_GRID, FINE_GRID):
        centres = CENTRES[grid]
        expected = [brute_force(grid, x, y, centres) for x, y in points]
        assert _cells(spark, grid, points) == expected
