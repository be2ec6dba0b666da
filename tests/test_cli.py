"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

from hotgrid.__main__ import main


def test_cli_writes_the_result(spark, sf_small, scratch):
    out = f"{scratch}/markers"
    main(["hotspots.message_markers", sf_small, out])
    written = spark.read.parquet(out)
    assert written.columns == ["cell", "count", "x", "y", "share", "area", "marker_size"]
    assert written.count() > 0
