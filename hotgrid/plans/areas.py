"""Where flagged messages concentrate in any period, in cells of fitting size, and above an area's usual level."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.grid import PLANE_HEIGHT, PLANE_WIDTH
from hotgrid.functions.numbers import is_finite
from hotgrid.operators.cells import block_of
from hotgrid.operators.density import dense_positions
from hotgrid.operators.flagging import binned, flagged_rows
from hotgrid.operators.messages import RECORD_KEY, distinct_records
from hotgrid.operators.timeline import hour_start
from hotgrid.plans import inputs
from hotgrid.plans.timeline import hourly_cell_counts
from hotgrid.sources.storage import new_job_dir, saved

# A rectangle with more than this share of all flagged records is divided, down to the deepest level.
DIVIDE_ABOVE_PERCENT = 1
DEEPEST = 10
# A record is in a dense area if this many of a thousand flagged records lie within this distance.
CLOSE = 50.0
DENSE_PER_MILLE = 3
# An alarm is raised when the flagged records above twice the usual level add up to this many.
ALARM_EXCESS = 5
USUAL_TIMES = 2
# Registers of a text sketch, as a power of two: a standard error of about 1.6%.
SKETCH_BITS = 12


# ------------------------------------------------------------- any period
def hourly_summaries(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write one summary per hour to the new folder ``target``: per cell the flagged records and a sketch of their texts."""
    flagged = binned(flagged_rows(inputs.records(spark, folder), inputs.matcher(spark, folder), ("broker_ts",)))
    # Only a hash of the text is shuffled.
    once = distinct_records(flagged.select(*RECORD_KEY, hour_start().alias("hour"), "cell", F.xxhash64("text").alias("_text")))
    summaries = once.groupBy("hour", "cell").agg(F.count(F.lit(1)).alias("count"), F.hll_sketch_agg("_text", SKETCH_BITS).alias("texts"))
    summaries.withColumn("day", F.to_date("hour")).repartition("day").write.partitionBy("day").parquet(target)
    return spark.read.parquet(target)


def period_hotspots(summaries: DataFrame, period: Column) -> DataFrame:
    """Per ``period`` and cell the flagged records, their share of the period and about how many different texts they carry."""
    found = summaries.groupBy(period.alias("period"), "cell").agg(F.sum("count").alias("count"), F.hll_sketch_estimate(F.hll_union_agg("texts")).alias("distinct_texts"))
    totals = summaries.groupBy(period.alias("period")).agg(F.sum("count").alias("_total"))
    share = (F.col("count") / F.col("_total")).alias("share")
    return found.join(totals, "period").select("period", "cell", "count", share, F.greatest("distinct_texts", F.lit(1)).alias("distinct_texts"))


def hotspots_between(summaries: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """:func:`period_hotspots` of the whole hours from ``start`` up to, and without, ``end``."""
    return period_hotspots(summaries.where((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end))), F.lit(start))


def daily_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspots of every UTC day, told from the stored hourly summaries."""
    summaries = hourly_summaries(spark, folder, f"{new_job_dir(spark, 'summaries')}/hours")
    return period_hotspots(summaries, F.window("hour", "1 day").start).withColumnRenamed("period", "day_start")


# ---------------------------------------------------------- fitting cells
def _place(value: Column, size: float) -> Column:
    """The deepest column or row of a coordinate, which on a dividing line belongs to the smaller side."""
    # The sides are exact binary fractions, so products are exact and only the division can be off by one.
    side = size / (1 << DEEPEST)
    near = F.ceil(value / side) - 1
    exact = F.when(value <= near * side, near - 1).when(value > (near + 1) * side, near + 1).otherwise(near)
    return F.greatest(exact, F.lit(0)).cast("int")


def adaptive_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Rectangles that cover the map, divided in four wherever more than 1% of all flagged records lie in one."""
    flagged = flagged_rows(inputs.records(spark, folder), inputs.matcher(spark, folder)).where(is_finite(F.col("x")) & is_finite(F.col("y")))
    x, y = (F.least(F.greatest(c, F.lit(0.0)), F.lit(float(top))) for c, top in (("x", PLANE_WIDTH), ("y", PLANE_HEIGHT)))
    placed = distinct_records(flagged.select(*RECORD_KEY, _place(x, PLANE_WIDTH).alias("_x"), _place(y, PLANE_HEIGHT).alias("_y")))
    deepest = placed.groupBy("_x", "_y").agg(F.count(F.lit(1)).alias("_n"))
    levels = deepest.select("*", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))).alias("depth"))
    counts = levels.groupBy("depth", F.expr(f"shiftright(_x, {DEEPEST} - depth)").alias("grid_x"), F.expr(f"shiftright(_y, {DEEPEST} - depth)").alias("grid_y")).agg(F.sum("_n").alias("count"))
    counts = saved(counts, "map-rectangles")
    total = counts.where("depth = 0").agg(F.coalesce(F.sum("count"), F.lit(0))).scalar()
    key = ["depth", "grid_x", "grid_y"]
    divided = counts.where((100 * F.col("count") > DIVIDE_ABOVE_PERCENT * total) & (F.col("depth") < DEEPEST)).select(*key)
    quarters = F.explode(F.array(*[F.struct((2 * F.col("grid_x") + i).alias("grid_x"), (2 * F.col("grid_y") + j).alias("grid_y")) for i in (0, 1) for j in (0, 1)])).alias("_q")
    whole = spark.range(1).select(*[F.lit(0).alias(c) for c in key])
    rectangles = whole.unionByName(divided.select((F.col("depth") + 1).alias("depth"), quarters).select("depth", "_q.*"))
    width, height = F.lit(float(PLANE_WIDTH)) / F.pow(F.lit(2.0), "depth"), F.lit(float(PLANE_HEIGHT)) / F.pow(F.lit(2.0), "depth")
    return rectangles.join(divided, key, "left_anti").join(counts, key, "left").select(
        *key,
        (F.col("grid_x") * width).alias("x_min"),
        ((F.col("grid_x") + 1) * width).alias("x_max"),
        (F.col("grid_y") * height).alias("y_min"),
        ((F.col("grid_y") + 1) * height).alias("y_max"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


# ------------------------------------------------------------ dense areas
def dense_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Areas of any shape, on the map or off it, in which flagged records crowd: their first record, number, centre and bounds."""
    flagged = flagged_rows(inputs.records(spark, folder), inputs.matcher(spark, folder)).where(is_finite(F.col("x")) & is_finite(F.col("y")))
    records = distinct_records(flagged.select(*RECORD_KEY, "x", "y"))
    positions = dense_positions(records, CLOSE, DENSE_PER_MILLE, [F.min(F.struct(*RECORD_KEY)).alias("first")])
    centre = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in "xy"]
    bounds = [f(c).alias(f"{c}_{f.__name__}") for c in "xy" for f in (F.min, F.max)]
    areas = positions.groupBy("group").agg(F.min("first").alias("first"), F.sum("n").alias("count"), *centre, *bounds)
    first = [F.col(f"first.{column}").alias(name) for column, name in zip(RECORD_KEY, ("first_partition", "first_offset"))]
    return areas.select(*first, "count", "x", "y", "x_min", "x_max", "y_min", "y_max")


# ----------------------------------------------------------------- alarms
def alarms_of(counts: list[tuple[int, int]], hours: int) -> Iterator[tuple[int, int, int, float]]:
    """``(alarm hour, onset hour, count, excess)`` of one area from its ``(hour, count)`` in order, over ``hours`` in all.

    The excess is kept times ``hours``, in whole numbers, so it is exact.
    """
    usual = USUAL_TIMES * sum(n for _, n in counts)
    excess, onset, count, before = 0, None, 0, None
    for hour, n in counts:
        if before is not None:
            excess = max(0, excess - usual * (hour - before - 1))
        if excess == 0:
            onset, count = None, 0
        before, excess = hour, max(0, excess + n * hours - usual)
        if excess:
            onset, count = (hour if onset is None else onset), count + n
        if excess >= ALARM_EXCESS * hours:
            yield hour, onset, count, excess / hours
            excess = 0


def hotspot_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which an area's flagged records, at once or little by little, climbed above twice their usual level.

    Areas are blocks of 10 x 10 cells. A task goes through the hours of an area, not through its records.
    """
    hour = F.expr("unix_seconds(window_start) div 3600").alias("hour")
    hourly = saved(hourly_cell_counts(spark, folder).groupBy(block_of(F.col("cell")).alias("block"), hour).agg(F.sum("count").alias("n")), "block-hours")
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()
    hours = last - first + 1 if first is not None else 0

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        counts = sorted(zip(rows["hour"].to_pylist(), rows["n"].to_pylist()))
        found = [(key[0].as_py(), *alarm) for alarm in alarms_of(counts, hours)]
        names, types = ["block", "alarm", "onset", "count", "excess"], [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array([row[k] for row in found], t) for k, t in enumerate(types)], names)

    alarms = hourly.groupBy("block").applyInArrow(run, "block int, alarm bigint, onset bigint, count bigint, excess double")
    times = [F.timestamp_seconds(F.col(c) * 3600).alias(f"{c}_hour") for c in ("alarm", "onset")]
    return alarms.select("block", *times, "count", "excess")
