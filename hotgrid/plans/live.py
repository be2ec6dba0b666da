"""Streaming jobs run over a folder of tables until the topic table is drained.

Each call streams ``wire_records`` from the folder into a fresh job folder
under the session's checkpoint root and returns the job's result table. In
production the same functions in :mod:`hotgrid.streaming.jobs` run with the
10-second trigger over the live topic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hotgrid.operators.cells import markers
from hotgrid.operators.legacy import valid_counts
from hotgrid.plans import inputs
from hotgrid.plans.serving import RESUMED_COUNTS_BATCH_SQL
from hotgrid.sources.keyed_store import KeyedStore
from hotgrid.sources.storage import new_job_dir, read_written
from hotgrid.sources.tables import read_table, stream_table, table_path
from hotgrid.streaming import fading, jobs, resends
from hotgrid.streaming.runner import LIVE, run_until


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, table_path(folder, "wire_records"), "wire_records")


def _paths(spark: SparkSession, name: str) -> jobs.JobPaths:
    return jobs.JobPaths(new_job_dir(spark, name))


def live_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table of all-time flagged counts per cell after streaming the whole topic."""
    return jobs.run_hotspot_counter(spark, _stream(spark, folder), inputs.matcher(spark, folder), _paths(spark, "live"))


def resumed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counter restarted on top of the legacy serving table: stored counts plus new flagged records."""
    base = valid_counts(read_table(spark, folder, "stored_counts"))
    return jobs.run_hotspot_counter(
        spark, _stream(spark, folder), inputs.matcher(spark, folder), _paths(spark, "resume"), base=base
    )


def live_map(spark: SparkSession, folder: str, store: KeyedStore | None = None) -> DataFrame:
    """Map markers kept up to date in ``store`` by a live counter that took over the stored counts.

    The store is created if absent, with the stored counts; one that has rows
    is continued. The counter runs on its 10-second trigger until every landed
    record is counted, is then told to stop, and the markers are read from the
    store. Without ``store`` a new table in the session's catalog is used.
    """
    paths = _paths(spark, "map")
    store = store or KeyedStore(spark, f"hotspots.live_{uuid.uuid4().hex[:12]}", location=f"{paths.root}/store")
    base = valid_counts(read_table(spark, folder, "stored_counts"))
    query, _ = jobs.start_hotspot_counter(
        spark, _stream(spark, folder), inputs.matcher(spark, folder), paths, trigger=LIVE, base=base, preview_rows=0, store=store
    )

    def all_counted() -> bool:
        query.processAllAvailable()
        return True

    run_until(query, all_counted)
    return markers(store.read())


def fading_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map markers on which a flagged message loses half its weight every six hours, after streaming the whole topic."""
    return fading.run_fading_map(spark, _stream(spark, folder), inputs.matcher(spark, folder), _paths(spark, "fading"))


def hotspot_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's bursts of flagged messages, none more than half an hour after the one before."""
    return fading.run_bursts(spark, _stream(spark, folder), inputs.matcher(spark, folder), _paths(spark, "bursts"))


def live_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged records whose payload had been sent within the 24 hours before, after streaming the whole topic."""
    return resends.run_resends(spark, _stream(spark, folder), inputs.matcher(spark, folder), _paths(spark, "resends"))


def console_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The up-to-ten updated (cell, count) rows the counter prints per micro-batch, with the batch id."""
    paths = _paths(spark, "preview")
    jobs.run_hotspot_counter(spark, _stream(spark, folder), inputs.matcher(spark, folder), paths, keep_preview=True)
    return read_written(spark, paths.preview, jobs.PREVIEW_SCHEMA)


def message_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per flagged record with its cell's running count at arrival."""
    return jobs.run_changelog(spark, _stream(spark, folder), inputs.matcher(spark, folder), _paths(spark, "changelog"))


def ingested_records(spark: SparkSession, folder: str) -> DataFrame:
    """The topic landed into a raw table, once per record."""
    return jobs.run_ingest(spark, _stream(spark, folder), _paths(spark, "ingest"))


def streamed_phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running hits per watch-list phrase after streaming the whole topic."""
    return jobs.run_phrase_counts(spark, _stream(spark, folder), inputs.matcher(spark, folder), _paths(spark, "phrases"))


def streamed_hourly_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (hour, cell) flagged counts after streaming the whole topic, late records included."""
    return jobs.run_hourly_cell_counts(spark, _stream(spark, folder), inputs.matcher(spark, folder), _paths(spark, "hourly"))


def streamed_all_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cell counts of all parsable records after streaming the whole topic."""
    return jobs.run_all_message_counts(spark, _stream(spark, folder), _paths(spark, "traffic"))


def watermarked_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-cell counts finalised behind a one-hour watermark (later records dropped)."""
    return jobs.run_windowed_counts(spark, _stream(spark, folder), inputs.matcher(spark, folder), _paths(spark, "windows"))


LIVE_MAP_SQL = RESUMED_COUNTS_BATCH_SQL.replace("WITH", "WITH resumed AS (WITH", 1) + """)
SELECT cell, count, CAST(34 * (cell % 100) + 17 AS DOUBLE) AS x,
       CAST(24 * (cell // 100) + 12 AS DOUBLE) AS y,
       count / total AS share, count / total * 2000 AS area, count / total * 80000 AS marker_size
FROM resumed, (SELECT sum(count) AS total FROM resumed)
"""

INGESTED_RECORDS_SQL = """
SELECT DISTINCT topic_partition, record_offset, broker_ts, topic, decode(payload) AS value FROM wire_records
"""
