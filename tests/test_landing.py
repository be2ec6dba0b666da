"""Audits of a landed topic on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from hotgrid.plans import landing
from hotgrid.sources.tables import WIRE_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _folder(spark, scratch, rows):
    data = [
        (p, o, T0 + dt.timedelta(seconds=s), None, None if payload is None else payload.encode(), "geo-posts")
        for p, o, s, payload in rows
    ]
    spark.createDataFrame(data, WIRE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, "wire_records.parquet"))
    return scratch


@pytest.fixture
def landed(spark, scratch):
    # Made-up records: a replayed run, a gap, a late record, a resend and a bad payload.
    rows = [
        (0, 10, 0, "1, 2, a"),
        (0, 11, 5, "1, 2, b"),
        (0, 11, 5, "1, 2, b"),
        (0, 12, 3, "1, 2, a"),
        (0, 15, 9, "abc, 2, c"),
        (0, 16, 1, None),
        (0, 17, 20, "1, 2, b"),
        (1, 0, 0, "5, 5, x"),
        (1, 1, 1, "5, 5, y"),
        (1, 1, 1, "5, 5, y"),
        (1, 1, 1, "5, 5, y"),
    ]
    return _folder(spark, scratch, rows)


def test_redelivered(spark, landed):
    got = sorted((r.topic_partition, r.record_offset, r.landings) for r in landing.redelivered_offsets(spark, landed).collect())
    assert got == [(0, 11, 2), (1, 1, 3)]


def test_gaps(spark, landed):
    got = sorted((r.topic_partition, r.gap_start, r.gap_end, r.missing) for r in landing.offset_gaps(spark, landed).collect())
    assert got == [(0, 13, 14, 2)]


def test_late(spark, landed):
    got = sorted((r.topic_partition, r.record_offset, r.lateness_us) for r in landing.late_records(spark, landed).collect())
    assert got == [(0, 12, 2_000_000), (0, 16, 8_000_000)]


def test_repeated_payloads(spark, landed):
    got = sorted((r.payload, r.records, r.first_ts) for r in landing.repeated_payloads(spark, landed).collect())
    assert got == [("1, 2, a", 2, T0), ("1, 2, b", 2, T0 + dt.timedelta(seconds=5))]


def test_partition_summary(spark, landed):
    got = {r.topic_partition: r for r in landing.partition_summary(spark, landed).collect()}
    p0 = got[0]
    assert (p0.landings, p0.records, p0.min_offset, p0.max_offset, p0.late, p0.rejects) == (7, 6, 10, 17, 2, 2)
    p1 = got[1]
    assert (p1.landings, p1.records, p1.late, p1.rejects) == (4, 2, 0, 0)
