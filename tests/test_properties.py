"""Laws the results obey on the middle-scale tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hotgrid.plans import hotspots, inputs, publishing, timeline


def _folder(data_root: str) -> str:
    return f"{data_root}/sf0.01"


def test_shares_sum_to_one_and_counts_to_the_total(spark, data_root):
    folder = _folder(data_root)
    markers = hotspots.message_markers(spark, folder)
    total = hotspots.flagged_total(spark, folder).first().total
    sums = markers.agg(F.sum("share").alias("s"), F.sum("count").alias("c")).first()
    assert math.isclose(sums.s, 1.0, rel_tol=1e-9)
    assert sums.c == total
    assert markers.where(F.abs(F.col("marker_size") - F.col("share") * 80000) > 1e-6).count() == 0


def test_injected_texts_are_flagged(spark, data_root):
    folder = _folder(data_root)
    injected = publishing.injected_texts(spark, folder).where(F.col("phrase").isNotNull())
    matcher = inputs.matcher(spark, folder)
    assert matcher.keep_flagged(injected, ["seq"]).count() == injected.count()


def test_results_do_not_depend_on_shuffle_partitions(spark, data_root):
    folder = _folder(data_root)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            counts = sorted(tuple(r) for r in hotspots.hotspot_counts(spark, folder).collect())
            numbered = sorted(tuple(r) for r in timeline.running_counts(spark, folder).collect())
            results.append((counts, numbered))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_running_counts_end_at_cell_counts(spark, data_root):
    folder = _folder(data_root)
    top = timeline.running_counts(spark, folder).groupBy("cell").agg(F.max("count").alias("n"), F.count(F.lit(1)).alias("rows"))
    counts = hotspots.hotspot_counts(spark, folder)
    joined = top.join(counts, "cell", "full_outer")
    assert joined.where(~(F.col("n").eqNullSafe(F.col("count")) & F.col("rows").eqNullSafe(F.col("count")))).count() == 0
