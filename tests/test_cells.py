"""Counts, markers, blocks and neighbourhoods over per-cell counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID
from hotgrid.operators import cells as C


def _counts(spark, rows):
    return spark.createDataFrame(rows, "cell INT, count LONG")


def test_markers_example(spark):
    got = {r.cell: r for r in C.markers(_counts(spark, [(0, 1), (4156, 2), (10000, 1)])).collect()}
    assert (got[0].x, got[0].y, got[0].share, got[0].area, got[0].marker_size) == (17.0, 12.0, 0.25, 500.0, 20000.0)
    assert (got[4156].x, got[4156].y, got[4156].share, got[4156].area, got[4156].marker_size) == (1921.0, 996.0, 0.5, 1000.0, 40000.0)
    assert (got[10000].x, got[10000].y) == (17.0, 2412.0)


def test_markers_of_nothing_is_nothing(spark):
    assert C.markers(_counts(spark, [])).count() == 0


def test_markers_zero_total_gives_null_share(spark):
    row = C.markers(_counts(spark, [(5, 0)])).first()
    assert row.share is None and row.area is None and row.marker_size is None


def test_coarse_blocks(spark):
    got = {r.block: (r["count"], r.cells) for r in C.coarse_counts(_counts(spark, [(0, 1), (9, 2), (10, 3), (1000, 4), (9999, 5), (10000, 6)])).collect()}
    assert got == {0: (3, 2), 1: (3, 1), 10: (4, 1), 99: (5, 1), 100: (6, 1)}


def test_neighbourhood_against_pairs(spark):
    rows = [(0, 1), (1, 2), (101, 4), (9900, 8), (9901, 16), (10000, 32), (5000, 64), (9999, 128)]
    got = {r.cell: (r["count"], r.area_count) for r in C.neighbourhood_sums(_counts(spark, rows)).collect()}

    def centre(c):
        return (17, 2412) if c == 10000 else (c % 100 * 34 + 17, c // 100 * 24 + 12)

    for cell, count in rows:
        cx, cy = centre(cell)
        expected = sum(n for c, n in rows if abs(centre(c)[0] - cx) <= 34 and abs(centre(c)[1] - cy) <= 24)
        assert got[cell] == (count, expected)


def test_neighbour_lists(spark):
    df = spark.createDataFrame([(0,), (10000,), (9900,), (5050,)], "cell INT")
    got = {r.cell: sorted(r.n) for r in df.select("cell", DEFAULT_GRID.neighbours("cell").alias("n")).collect()}
    assert got[0] == [0, 1, 100, 101]
    assert got[10000] == [9900, 9901, 10000]
    assert 10000 in got[9900]
    assert len(got[5050]) == 9


def test_top_cells_ties_to_lower_cell(spark):
    counts = _counts(spark, [(5, 3), (2, 3), (9, 1), (1, 7)])
    got = [(r.rank, r.cell, r["count"]) for r in C.top_cells(counts, 3, C.total_of(counts)).orderBy("rank").collect()]
    assert got == [(1, 1, 7), (2, 2, 3), (3, 5, 3)]


def test_counts_sum_to_rows_under_any_partitioning(spark):
    cells = spark.range(5000).select((F.col("id") % 7).cast("int").alias("cell"))
    for parts in (1, 3, 11):
        counts = C.cell_counts(cells.repartition(parts))
        assert counts.agg(F.sum("count")).first()[0] == 5000
