"""What the live counter keeps: offset ranges of handled records, and counts in a table the caller names."""

from __future__ import annotations

import random
import shutil
import uuid

import pytest

from hotgrid.plans import  live, serving
from hotgrid.sources.keyed_store import KeyedStore
from hotgrid.sources.seen_offsets import BLOCK, SeenOffsets, offset_ranges

KEYS = "topic_partition int, record_offset bigint"


@pytest.fixture
def store(spark, scratch):
    return KeyedStore(spark, f"test_counts.c{uuid.uuid4().hex[:8]}", location=f"{scratch}/store")


def counts(df):
    return {r.cell: r["count"] for r in df.collect()}


def test_ranges_equal_a_scan_over_the_sorted_offsets(spark):
    draw = random.Random(4)
    keys = [(p, draw.choice([0, BLOCK - 6, 5 * BLOCK]) + draw.randrange(12)) for p in (0, 1) for _ in range(40)]
    want = []
    for p, offset in sorted(set(keys)):
        if want and want[-1][0] == p and want[-1][2] == offset - 1:
            want[-1] = (p, want[-1][1], offset)
        else:
            want.append((p, offset, offset))
    assert sorted(map(tuple, offset_ranges(spark.createDataFrame(keys, KEYS)).collect())) == want


def test_each_record_is_new_once_whatever_the_batches(spark, scratch):
    draw, seen, had = random.Random(8), SeenOffsets(spark, scratch), set()
    for version in range(6):
        keys = [(draw.randrange(2), draw.randrange(60) + draw.choice([0, BLOCK - 30])) for _ in range(30)]
        batch = spark.createDataFrame(keys, KEYS)
        for _ in range(2):
            # The second time as after a crash between this and the batch's result.
            assert set(map(tuple, seen.unseen(batch, batch, version).collect())) == set(keys) - had
        had |= set(keys)
    assert seen.unseen(batch.limit(0), batch.limit(0), 6).isEmpty()


def test_store_keeps_the_newest_count_of_each_cell(spark, store):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "cell int, count bigint")

    store.create(rows((1, 5), (2, 7)))
    store.create(rows((1, 99)))
    store.upsert(rows((2, 8), (3, 1)))
    store.upsert(rows((2, 6)))
    assert counts(store.read()) == {1: 5, 2: 6, 3: 1}


def test_live_map_is_read_from_the_named_store(spark, sf_small, store):
    want = counts(serving.resumed_counts_batch(spark, sf_small))
    assert counts(live.live_map(spark, sf_small, store)) == want
    assert counts(store.read()) == want
