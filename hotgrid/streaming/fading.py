"""Live views of what is hot now: a map on which messages fade, and each cell's bursts.

Both keep sums that can be added in any order, so late records count by their
own time and the split into micro-batches doesn't matter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID
from hotgrid.operators.cells import AREA_SCALE, MARKER_SCALE
from hotgrid.operators.flagging import Matcher, flagged_cells, judged_records
from hotgrid.sources.serving_table import ServingTable, SlicedCounts
from hotgrid.streaming.jobs import JobPaths, set_aside, start_once
from hotgrid.streaming.runner import DRAIN, AddingSink, Trigger, finish

HALF_LIFE_HOURS = 6
# Messages of a cell this far apart, or less, belong to one burst.
BURST_GAP_MINUTES = 30
STRETCH = BURST_GAP_MINUTES * 60_000_000


def _faded(since: Column, until: Column | datetime) -> Column:
    """What is left at ``until`` of a weight of 1 at ``since``."""
    until = until if isinstance(until, Column) else F.lit(until)
    return F.pow(F.lit(2.0), (F.unix_micros(since) - F.unix_micros(until)) / F.lit(HALF_LIFE_HOURS * 3.6e9))


class FadingSink:
    """Adds each micro-batch's flagged records to the heat of their cells.

    A cell's heat is stored as of the latest flagged record there was when it last changed.
    """

    def __init__(self, spark: SparkSession, paths: JobPaths):
        schema = spark.createDataFrame([], "cell int, heat double, as_of timestamp").schema
        self.table, self.paths = ServingTable(spark, paths.serving, ["cell"], schema), paths

    def versions(self) -> list[int]:
        return self.table.versions()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            set_aside(batch, self.paths, batch_id)
            found, before = batch.where(F.col("cell").isNotNull()), self.table.read_before(batch_id)
            times = found.select("broker_ts").unionAll(before.select("as_of"))
            latest = times.agg(F.max("broker_ts").alias("latest")).scalar()
            added = found.groupBy("cell").agg(F.sum(_faded(F.col("broker_ts"), latest)).alias("_added"))
            kept = F.coalesce(F.col("heat") * _faded(F.col("as_of"), latest), F.lit(0.0))
            changed = added.join(before, "cell", "left").select("cell", (F.col("_added") + kept).alias("heat"), latest.alias("as_of"))
            self.table.upsert(changed, batch_id)
        finally:
            batch.unpersist()


def run_fading_map(spark: SparkSession, records: DataFrame, matcher: Matcher, paths: JobPaths, trigger: Trigger = DRAIN, deduplicate: bool = True) -> DataFrame:
    """Keep each cell's heat up to date and return the markers: centre, heat, share of all heat and drawn size."""
    sink = FadingSink(spark, paths)
    finish([start_once(spark, records, lambda batch: judged_records(batch, matcher, carry=("broker_ts",)), sink, paths, "fading", trigger, deduplicate)])
    cells = sink.table.read()
    heat = cells.select("cell", (F.col("heat") * _faded(F.col("as_of"), cells.agg(F.max("as_of")).scalar())).alias("heat"))
    shared = heat.withColumn("share", F.try_divide("heat", heat.agg(F.sum("heat")).scalar()))
    size = (F.col("share") * AREA_SCALE * MARKER_SCALE).alias("marker_size")
    return shared.select("cell", DEFAULT_GRID.centre_x("cell").alias("x"), DEFAULT_GRID.centre_y("cell").alias("y"), "heat", "share", size)


def bursts(stretches: DataFrame) -> DataFrame:
    """Join each cell's ``stretches`` (``first, last, count``) that lie close enough into bursts."""
    in_order = Window.partitionBy("cell").orderBy("stretch")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > STRETCH
    numbered = stretches.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_burst", F.sum("_new").over(in_order))
    return numbered.groupBy("cell", "_burst").agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("count").alias("count")).drop("_burst")


def run_bursts(spark: SparkSession, records: DataFrame, matcher: Matcher, paths: JobPaths, trigger: Trigger = DRAIN, deduplicate: bool = True) -> DataFrame:
    """Keep each cell's bursts up to date: ``cell, burst_start, burst_end, count``.

    Time is cut into stretches as long as the gap that ends a burst: records of one stretch belong together in any
    case. Each stretch is one stored row, whatever its number of records, and late ones can still join two bursts.
    """
    micros = F.unix_micros("broker_ts")
    stretch = ((micros - F.pmod(micros, F.lit(STRETCH))) / STRETCH).cast("bigint")
    schema = spark.createDataFrame([], "cell int, stretch bigint, first timestamp, last timestamp, count bigint").schema
    per_day = 24 * 60 // BURST_GAP_MINUTES
    table = SlicedCounts(spark, paths.serving, ["cell", "stretch"], schema, f"stretch div {per_day}", {"first": F.min, "last": F.max, "count": F.sum})
    measures = (F.min("broker_ts").alias("first"), F.max("broker_ts").alias("last"), F.count(F.lit(1)).alias("count"))
    sink = AddingSink(table, [F.col("cell"), stretch.alias("stretch")], measures)
    finish([start_once(spark, records, lambda batch: flagged_cells(batch, matcher, carry=("broker_ts",)), sink, paths, "bursts", trigger, deduplicate)])
    return bursts(table.read())
