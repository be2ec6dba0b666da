"""How hotspots move over time: hourly and sliding counts, first sightings, running numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.numbers import is_finite
from hotgrid.operators.flagging import flagged_cells, flagged_rows, parsed_flags
from hotgrid.operators.messages import RECORD_KEY, distinct_records
from hotgrid.operators.ordering import number_in_order
from hotgrid.operators.timeline import hour_start, sliding_windows
from hotgrid.plans import inputs
from hotgrid.plans.sql_statements import CELLS_CTE, FLAGGED_CTE

TS = ("broker_ts",)
# An hour of a cell raises an alert from this many flagged records, at this
# multiple of the cell's all-time flagged share.
ALERT_MIN_FLAGGED = 3
ALERT_MIN_LIFT = 2.0


def _flagged_in_time(spark: SparkSession, folder: str) -> DataFrame:
    return flagged_cells(inputs.records(spark, folder), inputs.matcher(spark, folder), carry=TS)


def hourly_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flagged records per (UTC hour, cell); a late record counts in its own hour."""
    found = _flagged_in_time(spark, folder)
    return found.groupBy(hour_start().alias("window_start"), "cell").agg(F.count(F.lit(1)).alias("count"))


def sliding_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flagged records per cell in one-hour windows starting every quarter hour."""
    found = _flagged_in_time(spark, folder)
    return found.groupBy(sliding_windows().start.alias("window_start"), "cell").agg(F.count(F.lit(1)).alias("count"))


def first_seen_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell: first and last flagged timestamps, and the first flagged record."""
    found = _flagged_in_time(spark, folder)
    first = F.min(F.struct("broker_ts", "topic_partition", "record_offset"))
    per_cell = found.groupBy("cell").agg(first.alias("_first"), F.max("broker_ts").alias("last_ts"))
    return per_cell.select(
        "cell",
        F.col("_first.broker_ts").alias("first_ts"),
        "last_ts",
        F.col("_first.topic_partition").alias("first_partition"),
        F.col("_first.record_offset").alias("first_offset"),
    )


def hourly_top_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: the cell with the most flagged records (ties to the lower cell) and its share of the hour."""
    hourly = hourly_cell_counts(spark, folder)
    best = F.max(F.struct(F.col("count"), (-F.col("cell")).alias("_neg_cell")))
    per_hour = hourly.groupBy("window_start").agg(best.alias("_best"), F.sum("count").alias("_total"))
    return per_hour.select(
        "window_start",
        (-F.col("_best._neg_cell")).cast("int").alias("cell"),
        F.col("_best.count").alias("count"),
        (F.col("_best.count") / F.col("_total")).alias("share"),
    )


def hourly_flagged_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: flagged records with finite coordinates and their mean position."""
    rows = flagged_rows(inputs.records(spark, folder), inputs.matcher(spark, folder), carry=TS)
    finite = distinct_records(rows.where(is_finite(F.col("x")) & is_finite(F.col("y"))).select(*RECORD_KEY, *TS, "x", "y"))
    return finite.groupBy(hour_start().alias("window_start")).agg(
        F.count(F.lit(1)).alias("flagged"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y")
    )


def hourly_flag_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: parsable records, flagged records and the flagged share."""
    flags = parsed_flags(inputs.records(spark, folder), inputs.matcher(spark, folder), carry=TS)
    per_hour = flags.groupBy(hour_start().alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("flagged"), F.lit(1))).alias("flagged")
    )
    return per_hour.withColumn("rate", F.col("flagged") / F.col("messages"))


def hotspot_rate_alerts(
    spark: SparkSession, folder: str, min_flagged: int = ALERT_MIN_FLAGGED, min_lift: float = ALERT_MIN_LIFT
) -> DataFrame:
    """Hours in which a cell's flagged share jumps well above the cell's own all-time share.

    Per (UTC hour, cell): parsable records, flagged records and their share;
    ``base_rate`` is the cell's flagged share over all time and ``lift`` the
    hour's share over it. An hour is listed when it holds at least
    ``min_flagged`` flagged records and its lift is at least
    ``min_lift``. Busy cells do not alert merely for being busy, and
    repeated landings count once.
    """
    flags = parsed_flags(inputs.records(spark, folder), inputs.matcher(spark, folder), carry=TS)
    flagged = F.count(F.when(F.col("flagged"), F.lit(1)))
    hourly = flags.groupBy(hour_start().alias("window_start"), "cell").agg(
        F.count(F.lit(1)).alias("messages"), flagged.alias("flagged")
    )
    # One row per cell with traffic: at most the grid's 10,001 cells.
    overall = hourly.groupBy("cell").agg((F.sum("flagged") / F.sum("messages")).alias("base_rate"))
    rated = hourly.join(overall, "cell").withColumn("rate", F.col("flagged") / F.col("messages"))
    lifted = rated.withColumn("lift", F.col("rate") / F.col("base_rate"))
    return lifted.where((F.col("flagged") >= min_flagged) & (F.col("lift") >= min_lift)).select(
        "window_start", "cell", "messages", "flagged", "rate", "base_rate", "lift"
    )


def running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct flagged record numbered within its cell in arrival order (time, partition, offset).

    The batch form of the per-message changelog. Numbering is split by
    ranges of the arrival order, so a hot cell is never held by one task.
    """
    found = _flagged_in_time(spark, folder)
    numbered = number_in_order(found, ["cell"], ["broker_ts", "topic_partition", "record_offset"], "count")
    return numbered.select(*RECORD_KEY, "cell", "count")


_HOURLY = FLAGGED_CTE + """,
hourly AS (
  SELECT time_bucket(INTERVAL 1 HOUR, broker_ts) AS window_start, cell, count(*) AS count
  FROM flagged GROUP BY 1, 2
)"""

HOURLY_CELL_COUNTS_SQL = "WITH" + _HOURLY + """
SELECT window_start, cell, count FROM hourly
"""

SLIDING_CELL_COUNTS_SQL = "WITH" + FLAGGED_CTE + """,
w AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, broker_ts) - INTERVAL (k * 15) MINUTE AS window_start, cell
  FROM flagged, range(4) r(k)
)
SELECT window_start, cell, count(*) AS count FROM w GROUP BY 1, 2
"""

FIRST_SEEN_PER_CELL_SQL = "WITH" + FLAGGED_CTE + """
SELECT cell, min(broker_ts) AS first_ts, max(broker_ts) AS last_ts,
       arg_min(topic_partition, (broker_ts, topic_partition, record_offset)) AS first_partition,
       arg_min(record_offset, (broker_ts, topic_partition, record_offset)) AS first_offset
FROM flagged GROUP BY cell
"""

HOURLY_TOP_CELL_SQL = "WITH" + _HOURLY + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, cell) AS rk,
         sum(count) OVER (PARTITION BY window_start) AS total
  FROM hourly
)
SELECT window_start, cell, count, count / total AS share FROM ranked WHERE rk = 1
"""

HOURLY_FLAGGED_CENTROID_SQL = "WITH" + FLAGGED_CTE + """
SELECT time_bucket(INTERVAL 1 HOUR, broker_ts) AS window_start, count(*) AS flagged, avg(x) AS mean_x, avg(y) AS mean_y
FROM flagged WHERE NOT (isnan(x) OR isnan(y) OR isinf(x) OR isinf(y))
GROUP BY 1
"""

HOURLY_FLAG_RATE_SQL = "WITH" + CELLS_CTE + """,
judged AS (
  SELECT broker_ts, EXISTS (SELECT 1 FROM watch_phrases w WHERE contains(c.text, w.phrase)) AS hit FROM cells c
)
SELECT time_bucket(INTERVAL 1 HOUR, broker_ts) AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE hit) AS flagged, count(*) FILTER (WHERE hit) / count(*) AS rate
FROM judged GROUP BY 1
"""

RUNNING_COUNTS_SQL = "WITH" + FLAGGED_CTE + """
SELECT topic_partition, record_offset, cell,
       row_number() OVER (PARTITION BY cell ORDER BY broker_ts, topic_partition, record_offset) AS count
FROM flagged
"""

HOTSPOT_RATE_ALERTS_SQL = "WITH" + CELLS_CTE + """,
judged AS (
  SELECT broker_ts, cell, EXISTS (SELECT 1 FROM watch_phrases w WHERE contains(c.text, w.phrase)) AS hit FROM cells c
),
hourly AS (
  SELECT time_bucket(INTERVAL 1 HOUR, broker_ts) AS window_start, cell,
         count(*) AS messages, count(*) FILTER (WHERE hit) AS flagged
  FROM judged GROUP BY 1, 2
),
overall AS (SELECT cell, sum(flagged) / sum(messages) AS base_rate FROM hourly GROUP BY cell)
SELECT h.window_start, h.cell, h.messages, h.flagged, h.flagged / h.messages AS rate, o.base_rate,
       (h.flagged / h.messages) / o.base_rate AS lift
FROM hourly h JOIN overall o USING (cell)
WHERE h.flagged >= 3 AND (h.flagged / h.messages) / o.base_rate >= 2.0
"""
