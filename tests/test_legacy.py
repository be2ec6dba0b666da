"""The legacy float serving table: validity, whole-number reads and float spacing."""

from __future__ import annotations

from pyspark.sql import functions as F

from hotgrid.operators.legacy import float_spacing, invalid_rows, valid_counts
from hotgrid.sources.serving_table import ServingTable
from hotgrid.sources.tables import COUNTS_SCHEMA


def test_valid_rows(spark):
    stored = spark.createDataFrame(
        [(0.0, 1.0), (10000.0, 5.0), (10001.0, 2.0), (2.5, 3.0), (7.0, None), (16.0, 16777216.0), (float("nan"), 1.0), (-1.0, 1.0)],
        "cell FLOAT, count FLOAT",
    )
    got = sorted((r.cell, r["count"]) for r in valid_counts(stored).collect())
    assert got == [(0, 1), (16, 16777216), (10000, 5)]
    assert invalid_rows(stored).count() == 5


def test_spacing(spark):
    df = spark.createDataFrame([(16777218,), (33554430,), (33554432,), (67108864,), (100,)], "count LONG")
    got = [r.s for r in df.select(float_spacing(F.col("count")).alias("s")).collect()]
    assert got == [2, 2, 4, 8, 1]


def test_large_counts_survive_the_serving_table(spark, scratch):
    table = ServingTable(spark, scratch, ["cell"], COUNTS_SCHEMA)
    table.upsert(spark.createDataFrame([(4864, 16777217)], COUNTS_SCHEMA), 0)
    assert table.read().first()["count"] == 16777217


def test_upsert_keeps_untouched_rows_and_skips_replays(spark, scratch):
    table = ServingTable(spark, scratch, ["cell"], COUNTS_SCHEMA)
    table.upsert(spark.createDataFrame([(0, 1), (4156, 2), (10000, 1)], COUNTS_SCHEMA), 0)
    table.upsert(spark.createDataFrame([(0, 3), (9999, 1)], COUNTS_SCHEMA), 1)
    expected = [(0, 3), (4156, 2), (9999, 1), (10000, 1)]
    assert sorted(tuple(r) for r in table.read().collect()) == expected
    # A replayed batch, even with different rows, is skipped.
    table.upsert(spark.createDataFrame([(0, 99)], COUNTS_SCHEMA), 1)
    assert sorted(tuple(r) for r in table.read().collect()) == expected


def test_backfill_writes_quarantine_and_counts(spark, sf_small, scratch):
    from hotgrid.operators.messages import quarantined_records
    from hotgrid.plans import hotspots, serving
    from hotgrid.sources.tables import read_table

    table = serving.backfill_counts(spark, sf_small, root=scratch)
    expected = hotspots.hotspot_counts(spark, sf_small)
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r) for r in expected.collect())
    bad = spark.read.parquet(f"{scratch}/quarantine")
    exact = quarantined_records(read_table(spark, sf_small, "wire_records"))
    assert sorted(tuple(r) for r in bad.collect()) == sorted(tuple(r) for r in exact.select(*bad.columns).collect())


def test_interrupted_snapshot_is_ignored_and_kept(spark, scratch):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    table = ServingTable(spark, scratch, ["cell"], COUNTS_SCHEMA)
    table.upsert(spark.createDataFrame([(0, 1)], COUNTS_SCHEMA), 0)
    # A made-up attempt at version 1 that died before its success marker.
    broken = os.path.join(scratch, f"v={1:020d}.interrupted")
    os.makedirs(broken)
    pq.write_table(pa.table({"cell": pa.array([0], pa.int32()), "count": pa.array([999], pa.int64())}), os.path.join(broken, "part-0.parquet"))
    assert table.versions() == [0]
    table.upsert(spark.createDataFrame([(0, 2)], COUNTS_SCHEMA), 1)
    assert [tuple(r) for r in table.read().collect()] == [(0, 2)]
    assert os.path.exists(broken)


def test_pruning_removes_only_this_writers_snapshots(spark, scratch):
    from hotgrid.sources import storage

    earlier = ServingTable(spark, scratch, ["cell"], COUNTS_SCHEMA)
    earlier.upsert(spark.createDataFrame([(0, 1)], COUNTS_SCHEMA), 0)
    writer = ServingTable(spark, scratch, ["cell"], COUNTS_SCHEMA)
    for version in range(1, 6):
        writer.upsert(spark.createDataFrame([(version, version)], COUNTS_SCHEMA), version)
    names = storage.list_children(spark, scratch)
    kept = sorted(int(n.split(".")[0][2:]) for n in names if n.startswith("v="))
    assert kept == [0, 3, 4, 5]
    assert sorted(tuple(r) for r in writer.read().collect()) == [(0, 1), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
