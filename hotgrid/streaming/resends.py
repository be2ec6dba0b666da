"""Flagged messages sent again within a day, reported while the stream runs.

Records with the same payload are compared by their own time, so one that comes late can still make a resend of a
record that was there before it. What is kept for this is one row per payload and day: its first record
and its last time. Any other record of that day follows the first within 24 hours, and the first is a resend only if
the day before ended less than 24 hours earlier. So a payload sent a million times a day takes one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.flagging import Matcher, flagged_cells
from hotgrid.operators.messages import RECORD_KEY
from hotgrid.sources.serving_table import SlicedCounts
from hotgrid.sources.storage import read_written, write_once
from hotgrid.streaming.jobs import JobPaths, start_once
from hotgrid.streaming.runner import DRAIN, Trigger, finish

RESEND_SCHEMA = "topic_partition int, record_offset bigint, broker_ts timestamp, cell int"
DAY_SCHEMA = "digest binary, day bigint, first struct<broker_ts: timestamp, topic_partition: int, record_offset: bigint>, last timestamp, cell int"
DAY = "(unix_micros(broker_ts) - pmod(unix_micros(broker_ts), 86400000000)) div 86400000000"
COMBINE = {"first": F.min, "last": F.max, "cell": F.min}


def _with_day_before(days: DataFrame) -> DataFrame:
    """``days`` with ``before``, the payload's last time on the day before."""
    earlier = days.select("digest", (F.col("day") + 1).alias("day"), F.col("last").alias("before"))
    return days.join(earlier, ["digest", "day"], "left")


def _follows(time: Column | str, before: Column | str) -> Column:
    """Whether the day before ended at most 24 hours before ``time``."""
    return F.coalesce(F.unix_micros(time) - F.unix_micros(before) <= 86_400_000_000, F.lit(False))


@dataclass
class ResendSink:
    """Reports each record once: when it arrives, or when a late one before it makes it a resend."""

    table: SlicedCounts
    paths: JobPaths

    def versions(self) -> list[int]:
        return self.table.versions()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("broker_ts is not null").withColumn("day", F.expr(DAY)).persist()
        try:
            record = F.struct("broker_ts", *RECORD_KEY)
            new = rows.groupBy("digest", "day").agg(F.min(record).alias("first"), F.max("broker_ts").alias("last"), F.min("cell").alias("cell")).persist()
            # A row per day, not per record.
            days = [row.day for row in new.select("day").distinct().collect()]
            near = sorted({day + step for day in days for step in (-1, 0, 1)})
            old = self.table.read_before(batch_id, near).join(new.select("digest").distinct(), "digest", "left_semi")
            both = old.unionByName(new).groupBy("digest", "day").agg(*[f(c).alias(c) for c, f in COMBINE.items()])
            now = _with_day_before(both).select("digest", "day", F.col("first").alias("_first"), F.col("before").alias("_before"))
            arrived = rows.select("digest", "day", record.alias("first"), "cell")
            # Of the records before, only the first of a day can have been none.
            waiting = _with_day_before(old).where(~_follows("first.broker_ts", "before")).select("digest", "day", "first", "cell")
            again = (F.col("first") != F.col("_first")) | _follows("first.broker_ts", "_before")
            found = arrived.unionByName(waiting).join(now, ["digest", "day"]).where(again).select("first.*", "cell")
            # Before the table: a batch that stops between the two finds its report written and keeps it.
            write_once(found, f"{self.paths.output}/batch={batch_id}")
            self.table.add(new, batch_id)
            new.unpersist()
        finally:
            rows.unpersist()


def run_resends(spark: SparkSession, records: DataFrame, matcher: Matcher, paths: JobPaths, trigger: Trigger = DRAIN, deduplicate: bool = True) -> DataFrame:
    """Report flagged records whose payload, byte for byte, another record had at most 24 hours before.

    A record without a time has no place in the order and is no resend. Start it again with the same ``paths`` to go on.
    """

    def flagged(batch: DataFrame) -> DataFrame:
        return flagged_cells(batch.withColumn("digest", F.unhex(F.sha2("payload", 256))), matcher, carry=("broker_ts", "digest"))

    schema = spark.createDataFrame([], DAY_SCHEMA).schema
    table = SlicedCounts(spark, paths.serving, ["digest", "day"], schema, "day", COMBINE)
    finish([start_once(spark, records, flagged, ResendSink(table, paths), paths, "resends", trigger, deduplicate)])
    return read_written(spark, paths.output, RESEND_SCHEMA)
