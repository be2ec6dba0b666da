"""Streaming jobs after a crash, with a watch list of any size, and on the live trigger."""

from __future__ import annotations

import glob
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from hotgrid.operators.matching import AutomatonMatcher, IndexedMatcher
from hotgrid.plans import hotspots, inputs, live, publishing, timeline
from hotgrid.sources.storage import read_written, write_once


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_interrupted_write_is_not_read(spark, scratch):
    df = spark.range(20).select(F.col("id").alias("n"))
    df.write.parquet(f"{scratch}/batch=0/interrupted")
    os.remove(f"{scratch}/batch=0/interrupted/_SUCCESS")
    write_once(df, f"{scratch}/batch=0")
    write_once(df, f"{scratch}/batch=0")
    assert rows(read_written(spark, scratch, "n bigint")) == [(n,) for n in range(20)]


@pytest.mark.parametrize(
    "stream, batch",
    [
        (live.live_counts, hotspots.hotspot_counts),
        (live.streamed_hourly_cell_counts, timeline.hourly_cell_counts),
        (live.streamed_phrase_counts, lambda s, f: hotspots.phrase_hit_counts(s, f).where("hits > 0")),
        (live.message_changelog, lambda s, f: timeline.running_counts(s, f)),
    ],
)
@pytest.mark.parametrize("automaton", [True, False])
def test_streams_match_lists_past_the_inline_bound(spark, sf_small, monkeypatch, stream, batch, automaton):
    expected = batch(spark, sf_small)
    if not automaton:
        monkeypatch.setattr("hotgrid.operators.matching.MAX_AUTOMATON_BYTES", 0)
    monkeypatch.setattr("hotgrid.functions.phrases.MAX_INLINE_PHRASES", 0)
    assert isinstance(inputs.matcher(spark, sf_small), AutomatonMatcher if automaton else IndexedMatcher)
    found = stream(spark, sf_small)
    if "count" in found.columns and "record_offset" in found.columns:
        keys = ["topic_partition", "record_offset", "cell"]
        found, expected = found.select(*keys), expected.select(*keys)
    assert rows(found.select(*expected.columns)) == rows(expected)


def test_short_phrase_among_long_ones(spark):
    phrases = [(1, "q")] + [(k, f"phrase number {k}") for k in range(2, 3000)]
    matcher = IndexedMatcher(spark.createDataFrame(phrases, "phrase_id bigint, phrase string"))
    assert matcher.lengths == [1, 8]
    texts = spark.createDataFrame([(1, "a quiet phrase number 17!"), (2, "nothing"), (3, None), (4, "q")], "id int, text string")
    assert rows(matcher.matches(texts, ["id"]).select("id", "phrase_id")) == [(1, 1), (1, 17), (4, 1)]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_empty_corpus_gives_no_texts(spark, adaptive):
    from hotgrid.operators.corpus import round_robin

    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        points = spark.range(3).select(F.col("id").alias("seq"))
        texts = spark.createDataFrame([], "text_id bigint, text string")
        assert round_robin(points, texts).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_round_trip_reads_the_topic(spark, sf_small, scratch):
    messages = publishing._messages(spark, sf_small)
    matcher = inputs.matcher(spark, sf_small)
    messages.limit(0).select("value").write.parquet(f"{scratch}/topic")
    assert publishing.compare_published(spark, messages, f"{scratch}/topic", matcher).where("agrees").count() == 0


def test_phrase_jobs_keep_texts_out_of_shuffles(spark, sf_small):
    for job in (hotspots.phrase_matches, hotspots.phrase_hit_counts, hotspots.cell_phrase_counts, hotspots.phrase_cooccurrence):
        plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
        grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
        assert grouped and not any("text#" in line for line in grouped)
