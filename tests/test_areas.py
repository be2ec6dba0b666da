"""Fitting cells, alarms, periods, fading heat and bursts against plain loops over the flagged records."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hotgrid.functions.numbers import is_finite
from hotgrid.operators import density
from hotgrid.operators.cells import block_of
from hotgrid.operators.flagging import binned, flagged_rows
from hotgrid.operators.messages import distinct_records
from hotgrid.plans import areas, inputs, live
from hotgrid.sources.storage import new_job_dir
from hotgrid.streaming import fading

GAP = timedelta(minutes=30)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def flagged(spark, folder):
    """All distinct flagged records with their cell and block."""
    found = binned(flagged_rows(inputs.records(spark, folder), inputs.matcher(spark, folder), ("broker_ts",)))
    return distinct_records(found).withColumns({"block": block_of(F.col("cell")), "finite": is_finite(F.col("x")) & is_finite(F.col("y"))}).collect()


def bursts_of(flagged):
    times, want = defaultdict(list), []
    for r in flagged:
        times[r.cell].append(r.broker_ts)
    for cell, found in times.items():
        start = last = None
        for ts in sorted(found):
            if last is None or ts - last > GAP:
                want.append([cell, ts, ts, 0])
            want[-1][2], want[-1][3], last = ts, want[-1][3] + 1, ts
    return sorted(map(tuple, want))


def heat_of(flagged):
    latest, heat = max(r.broker_ts for r in flagged), Counter()
    for r in flagged:
        heat[r.cell] += 2 ** (-(latest - r.broker_ts).total_seconds() / 21600)
    return heat


def test_fitting_cells_equal_recursive_division(spark, folder, flagged):
    points = [(min(max(r.x, 0), 3480), min(max(r.y, 0), 2470)) for r in flagged if r.finite]
    want = []

    def divide(depth, gx, gy, inside):
        w, h = 3480 / 2**depth, 2470 / 2**depth
        if 100 * len(inside) <= len(points) or depth == 10:
            want.append((depth, gx, gy, gx * w, (gx + 1) * w, gy * h, (gy + 1) * h, len(inside)))
            return
        right, upper = (2 * gx + 1) * w / 2, (2 * gy + 1) * h / 2
        for i in (0, 1):
            for j in (0, 1):
                divide(depth + 1, 2 * gx + i, 2 * gy + j, [(x, y) for x, y in inside if (x > right) == bool(i) and (y > upper) == bool(j)])

    divide(0, 0, 0, points)
    assert sorted(map(tuple, areas.adaptive_cells(spark, folder).collect())) == sorted(want)


def test_alarms_equal_a_loop_over_all_hours(spark, folder, flagged):
    hour = lambda r: int(r.broker_ts.timestamp()) // 3600
    counts, total = Counter((r.block, hour(r)) for r in flagged), Counter(r.block for r in flagged)
    first, last = min(map(hour, flagged)), max(map(hour, flagged))
    n, want = last - first + 1, []
    for block in total:
        excess, run = 0, []
        for h in range(first, last + 1):
            excess = max(0, excess + counts[block, h] * n - 2 * total[block])
            run = [*run, h] if excess else []
            if excess >= 5 * n:
                want.append((block, h, run[0], sum(counts[block, k] for k in run), excess / n))
                excess, run = 0, []
    got = areas.hotspot_alarms(spark, folder).select("block", F.expr("unix_seconds(alarm_hour) div 3600"), F.expr("unix_seconds(onset_hour) div 3600"), "count", "excess")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_rises_are_dated_and_start_anew_after_an_alarm():
    # Ten hours with 20 records: twice the usual level is 4 an hour.
    assert list(areas.alarms_of([(0, 6), (1, 6), (2, 5), (9, 3)], 10)) == [(2, 0, 17, 5.0)]
    assert list(areas.alarms_of([(0, 10), (1, 10)], 10)) == [(0, 0, 10, 6.0), (1, 1, 10, 6.0)]


def test_periods_are_told_from_the_summaries(spark, folder, flagged):
    day = lambda r: int(r.broker_ts.timestamp()) // 86400
    counts, texts, total = Counter((day(r), r.cell) for r in flagged), defaultdict(set), Counter(map(day, flagged))
    for r in flagged:
        texts[day(r), r.cell].add(r.text)
    got = {(r.day, r.cell): r for r in areas.daily_hotspots(spark, folder).withColumn("day", F.expr("unix_seconds(day_start) div 86400")).collect()}
    assert {k: r["count"] for k, r in got.items()} == dict(counts)
    assert all(math.isclose(r.share, counts[k] / total[k[0]]) for k, r in got.items())
    assert sum(abs(r.distinct_texts - len(texts[k])) <= 0.05 * len(texts[k]) for k, r in got.items()) >= 0.95 * len(got)
    summaries = areas.hourly_summaries(spark, folder, new_job_dir(spark, "test"))
    start = min(r.broker_ts for r in flagged).replace(minute=0, second=0, microsecond=0) + timedelta(hours=3)
    some = areas.hotspots_between(summaries, start, start + timedelta(hours=30))
    assert {r.cell: r["count"] for r in some.collect()} == dict(Counter(r.cell for r in flagged if start <= r.broker_ts < start + timedelta(hours=30)))


def test_heat_and_bursts_equal_loops(spark, folder, flagged):
    heat = heat_of(flagged)
    got = {r.cell: r for r in live.fading_map(spark, folder).collect()}
    assert got.keys() == heat.keys() and all(math.isclose(got[c].heat, heat[c], rel_tol=1e-9) for c in heat)
    assert math.isclose(sum(r.share for r in got.values()), 1)
    assert sorted(map(tuple, live.hotspot_bursts(spark, folder).collect())) == bursts_of(flagged)


def dense_areas_of(points, radius, per_mille):
    """Areas as sets of keys, comparing every point with every other."""
    close = {p: [q for q in points if math.dist(points[p], points[q]) <= radius] for p in points}
    left, areas = {p for p in points if 1000 * len(close[p]) >= per_mille * len(points)}, set()
    while left:
        area, edge = set(), [min(left)]
        while edge:
            p = edge.pop()
            if p in left:
                left.remove(p)
                area.add(p)
                edge += close[p]
        areas.add(frozenset(area))
    return areas


def test_dense_areas_equal_comparing_all_records(spark, folder, flagged):
    points = {(r.topic_partition, r.record_offset): (r.x, r.y) for r in flagged if r.finite}
    want = {}
    for area in dense_areas_of(points, areas.CLOSE, areas.DENSE_PER_MILLE):
        x, y = zip(*(points[p] for p in area))
        want[min(area)] = [len(area), sum(x) / len(x), sum(y) / len(y), min(x), max(x), min(y), max(y)]
    got = {tuple(r[:2]): list(r[2:]) for r in areas.dense_areas(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key]) for key in want)


@pytest.mark.parametrize(("radius", "per_mille"), [(5.0, 12), (7.0, 40), (0.9, 4)])
def test_dense_positions_when_rectangles_are_divided(spark, monkeypatch, radius, per_mille):
    monkeypatch.setattr(density, "POSITIONS_LEFT", 4)
    draw = random.Random(3)
    # Rings, a crowded spot, a line, and places at the ends of the number range.
    places = [(20 + r * math.cos(a), 20 + r * math.sin(a)) for r in (8, 9, 25) for a in (draw.random() * 6.3 for _ in range(60))]
    places += [(50.0, 50.0)] * 40 + [(k / 2, -30.0) for k in range(80)] + [(1e300, -1e300)] * 9 + [(-1e12, 3.0)] * 3 + [(1.2e8, 0.0), (1.2e8 + 4, 3.0)]
    points = {(0, k): place for k, place in enumerate(places)}
    rows = spark.createDataFrame([(k, *place) for (_, k), place in points.items()], "k int, x double, y double")
    groups = defaultdict(set)
    for r in density.dense_positions(rows, radius, per_mille, [F.collect_list("k").alias("ks")]).collect():
        groups[r.group].update((0, k) for k in r.ks)
    assert set(map(frozenset, groups.values())) == dense_areas_of(points, radius, per_mille)


def test_no_records_no_dense_areas(spark):
    none = spark.createDataFrame([], "k int, x double, y double")
    assert density.dense_positions(none, 5.0, 3, []).count() == 0
