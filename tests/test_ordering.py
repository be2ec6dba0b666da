"""Ordered numbering and running maxima without a whole group in one task."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hotgrid.operators.ordering import number_in_order, prior_max


def _rows(n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One key holds about a third of all rows.
        key = 0 if rng.random() < 0.34 else rng.randrange(1, 40)
        rows.append((i, key, rng.randrange(0, 500), rng.random()))
    return rows


def test_number_in_order_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id LONG, key INT, t INT, v DOUBLE")
    got = {r.id: r.n for r in number_in_order(df, ["key"], ["t", "id"], "n", blocks=7).collect()}
    expected = {}
    for key in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        for k, r in enumerate(ordered, start=1):
            expected[r[0]] = k
    assert got == expected


def test_number_whole_table(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v"))
    got = sorted((r.v, r.n) for r in number_in_order(df, [], ["v"], "n", blocks=5).collect())
    assert got == [(v, v + 1) for v in range(1000)]


def test_prior_max_matches_scan(spark):
    rows = _rows(1500, seed=5)
    df = spark.createDataFrame(rows, "id LONG, key INT, t INT, v DOUBLE")
    got = {r.id: r.m for r in prior_max(df, ["key"], ["id"], "v", "m", blocks=6).collect()}
    best = {}
    expected = {}
    for r in sorted(rows, key=lambda r: r[0]):
        expected[r[0]] = best.get(r[1])
        best[r[1]] = max(best.get(r[1], float("-inf")), r[3])
    assert got == expected
