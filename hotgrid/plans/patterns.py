"""How hotspots last, move and stand out: runs of busy hours, episodes in space and time, and areas flagged beyond their traffic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID
from hotgrid.operators import cells as C
from hotgrid.operators.components import connected_groups
from hotgrid.plans.hotspots import cell_flag_rates
from hotgrid.plans.sql_statements import CELLS_CTE, FLAGGED_CTE
from hotgrid.plans.timeline import hourly_cell_counts
from hotgrid.sources.storage import ensure_checkpoint_dir

TOP_CELLS = 10
HOT_SHARE = Decimal("0.005")
AREA_RADIUS = 5
HOUR_SECONDS = 3600
# Cell numbers fit in this many bits of an (hour, cell) number.
CELL_BITS = 14


def _hour_number(ts: str = "window_start") -> Column:
    return F.floor(F.unix_seconds(ts) / HOUR_SECONDS)


def _hour_time(number: Column) -> Column:
    return F.timestamp_seconds(number * HOUR_SECONDS)


def hotspot_persistence(spark: SparkSession, folder: str, top: int = TOP_CELLS) -> DataFrame:
    """Per cell: its longest run of consecutive hours among the ``top`` busiest flagged cells.

    Ties in an hour go to the lower cell, ties between runs to the earlier
    one. ``top_hours`` counts all hours in which the cell was among them.
    The windows hold an hour's cells, or a cell's hours: neither grows with the number of messages.
    """
    busiest = Window.partitionBy("window_start").orderBy(F.desc("count"), "cell")
    listed = hourly_cell_counts(spark, folder).withColumn("_rank", F.row_number().over(busiest)).where(F.col("_rank") <= top)
    hours = listed.select("cell", _hour_number().alias("_hour"))
    # Within a run of consecutive hours, hour minus position stays the same.
    position = F.row_number().over(Window.partitionBy("cell").orderBy("_hour"))
    runs = hours.withColumn("_run", F.col("_hour") - position).groupBy("cell", "_run").agg(
        F.count(F.lit(1)).alias("_length"), F.min("_hour").alias("_start")
    )
    best = F.max(F.struct("_length", (-F.col("_start")).alias("_earliest")))
    return runs.groupBy("cell").agg(best.alias("_best"), F.sum("_length").alias("top_hours")).select(
        "cell", F.col("_best._length").alias("longest_run"), _hour_time(-F.col("_best._earliest")).alias("run_start"), "top_hours"
    )


def hotspot_episodes(spark: SparkSession, folder: str, min_share: Decimal = HOT_SHARE) -> DataFrame:
    """Hot cells of neighbouring places and hours joined into episodes.

    A cell is hot in an hour in which it holds at least ``min_share`` of the
    flagged records, so an hour has at most ``1 / min_share`` hot cells. Hot
    cells are linked to those up to one hour, column and row away; an episode is everything
    that links connect, with its first hour, the smallest cell in it, its
    last hour, its distinct cells, its records and its busiest hour.
    """
    ensure_checkpoint_dir(spark)
    total = F.sum("count").over(Window.partitionBy("window_start")).cast("decimal(20,0)")
    column, row = F.col("cell") % DEFAULT_GRID.columns, F.floor(F.col("cell") / DEFAULT_GRID.columns)
    hot = (
        hourly_cell_counts(spark, folder)
        .withColumn("_total", total)
        .where(F.col("count") >= F.col("_total") * F.lit(min_share))
        .select("cell", "count", _hour_number().alias("hour"), column.cast("long").alias("column"), row.alias("row"))
        # Numbers follow hour, then cell: the smallest of an episode is its first.
        .withColumn("node", F.shiftleft("hour", CELL_BITS) + F.col("cell"))
        .checkpoint(eager=True)
    )
    near = F.array(*[F.struct(*[F.lit(d).alias(n) for n, d in zip("hcr", (h, c, r))]) for h in (-1, 0, 1) for c in (-1, 0, 1) for r in (-1, 0, 1)])
    reached = hot.select(F.col("node").alias("src"), "hour", "column", "row", F.explode(near).alias("_d")).select(
        "src", (F.col("hour") + F.col("_d.h")).alias("hour"), (F.col("column") + F.col("_d.c")).alias("column"), (F.col("row") + F.col("_d.r")).alias("row")
    )
    links = reached.join(hot.select(F.col("node").alias("dst"), "hour", "column", "row"), ["hour", "column", "row"]).select("src", "dst")
    members = hot.join(connected_groups(hot, links), "node").select("group", "hour", "cell", "count")
    extent = members.groupBy("group").agg(F.max("hour").alias("_last"), F.count_distinct("cell").alias("cells"))
    by_hour = members.groupBy("group", "hour").agg(F.sum("count").alias("_n"))
    peak = by_hour.groupBy("group").agg(F.sum("_n").alias("count"), F.max(F.struct("_n", (-F.col("hour")).alias("_earliest"))).alias("_peak"))
    return extent.join(peak, "group").select(
        _hour_time(F.shiftright("group", CELL_BITS)).alias("first_hour"),
        F.col("group").bitwiseAND(F.lit((1 << CELL_BITS) - 1)).cast("int").alias("first_cell"),
        _hour_time(F.col("_last")).alias("last_hour"),
        "cells",
        "count",
        _hour_time(-F.col("_peak._earliest")).alias("peak_hour"),
    )


def unusual_hotspots(spark: SparkSession, folder: str, radius: int = AREA_RADIUS) -> DataFrame:
    """Per cell with traffic: the surrounding square whose flagged records exceed what its traffic explains the most.

    Squares reach 0 to ``radius`` cells around the cell. The score is the
    log-likelihood ratio of a square flagged at its own rate against one
    flagged at the map's rate, 0 where fewer are flagged than expected; the smallest
    square wins ties. Each cell sends its counts to the cells around it, so work is bounded by the grid.
    """
    ensure_checkpoint_dir(spark)
    cells = cell_flag_rates(spark, folder).select("cell", "messages", "flagged").checkpoint(eager=True)
    column, row = F.col("cell") % DEFAULT_GRID.columns, F.floor(F.col("cell") / DEFAULT_GRID.columns)
    placed = cells.select("cell", "messages", "flagged", column.cast("long").alias("column"), row.alias("row"))
    steps = F.sequence(F.lit(-radius), F.lit(radius))
    sent = (
        placed.withColumn("_c", F.explode(steps)).withColumn("_r", F.explode(steps))
        .select((F.col("column") + F.col("_c")).alias("column"), (F.col("row") + F.col("_r")).alias("row"),
                F.greatest(F.abs("_c"), F.abs("_r")).alias("_ring"), "messages", "flagged")
    )
    received = sent.join(placed.select("cell", "column", "row"), ["column", "row"])
    sums = [F.sum(F.when(F.col("_ring") <= r, F.col(name))).alias(f"_{name}{r}") for r in range(radius + 1) for name in ("messages", "flagged")]
    areas = received.groupBy("cell").agg(*sums).withColumn("_n", C.total_of(cells, "messages")).withColumn("_f", C.total_of(cells, "flagged"))

    def area(r: int) -> Column:
        n, c, flagged = F.col(f"_messages{r}"), F.col(f"_flagged{r}"), F.col("_f")
        expected = flagged * n / F.col("_n")
        rest = F.when(flagged > c, (flagged - c) * F.ln((flagged - c) / (flagged - expected))).otherwise(0.0)
        score = F.when(c > expected, c * F.ln(c / expected) + rest).otherwise(0.0)
        return F.struct(F.round(score, 4).alias("score"), F.lit(-r).alias("radius"), n.alias("messages"), c.alias("flagged"), expected.alias("expected"))

    best = areas.select("cell", F.greatest(*[area(r) for r in range(radius + 1)]).alias("_best"))
    return best.select("cell", (-F.col("_best.radius")).alias("radius"), *[f"_best.{x}" for x in ("messages", "flagged", "expected", "score")])


_HOURLY = FLAGGED_CTE + """,
hourly AS (
  SELECT epoch(time_bucket(INTERVAL 1 HOUR, broker_ts))::BIGINT // 3600 AS hour, cell, count(*) AS count FROM flagged GROUP BY 1, 2
)"""

HOTSPOT_PERSISTENCE_SQL = "WITH" + _HOURLY + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY count DESC, cell) AS k FROM hourly),
hours AS (SELECT cell, hour, hour - row_number() OVER (PARTITION BY cell ORDER BY hour) AS run FROM ranked WHERE k <= 10),
runs AS (SELECT cell, min(hour) AS start, count(*) AS length FROM hours GROUP BY cell, run),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY cell ORDER BY length DESC, start) AS k, sum(length) OVER (PARTITION BY cell) AS top_hours FROM runs
)
SELECT cell, length AS longest_run, to_timestamp(start * 3600) AS run_start, top_hours FROM ordered WHERE k = 1
"""

HOTSPOT_EPISODES_SQL = "WITH RECURSIVE" + _HOURLY + """,
hot AS (
  SELECT hour, cell, count, hour * 16384 + cell AS node
  FROM (SELECT *, sum(count) OVER (PARTITION BY hour) AS total FROM hourly) WHERE count * 1000 >= total * 5
),
links AS (
  SELECT a.node AS a, b.node AS b FROM hot a JOIN hot b
  ON abs(a.hour - b.hour) <= 1 AND abs(a.cell % 100 - b.cell % 100) <= 1 AND abs(a.cell // 100 - b.cell // 100) <= 1
),
reach AS (SELECT node AS start, node FROM hot UNION SELECT r.start, l.b FROM reach r JOIN links l ON l.a = r.node),
groups AS (SELECT start AS node, min(node) AS first FROM reach GROUP BY 1),
members AS (SELECT g.first, h.* FROM hot h JOIN groups g USING (node)),
peaks AS (
  SELECT first, hour, row_number() OVER (PARTITION BY first ORDER BY sum(count) DESC, hour) AS k FROM members GROUP BY first, hour
)
SELECT to_timestamp(m.first // 16384 * 3600) AS first_hour, (m.first % 16384)::INTEGER AS first_cell,
       to_timestamp(max(m.hour) * 3600) AS last_hour, count(DISTINCT m.cell) AS cells, sum(m.count)::BIGINT AS count,
       to_timestamp(any_value(p.hour) * 3600) AS peak_hour
FROM members m JOIN peaks p ON p.first = m.first AND p.k = 1 GROUP BY m.first
"""

UNUSUAL_HOTSPOTS_SQL = "WITH" + CELLS_CTE + """,
judged AS (SELECT cell, EXISTS (SELECT 1 FROM watch_phrases w WHERE contains(c.text, w.phrase)) AS hit FROM cells c),
counts AS (SELECT cell, count(*) AS n, count(*) FILTER (WHERE hit) AS c FROM judged GROUP BY cell),
total AS (SELECT sum(n) AS n, sum(c) AS c FROM counts),
areas AS (
  SELECT a.cell, r.r::INTEGER AS radius, sum(b.n)::BIGINT AS messages, sum(b.c)::BIGINT AS flagged
  FROM counts a, range(6) r(r), counts b
  WHERE abs(a.cell % 100 - b.cell % 100) <= r.r AND abs(a.cell // 100 - b.cell // 100) <= r.r GROUP BY 1, 2
),
expected AS (SELECT a.*, t.c::DOUBLE * messages / t.n AS expected, t.c AS c FROM areas a, total t),
scored AS (
  SELECT *, round(CASE WHEN flagged > expected THEN flagged * ln(flagged / expected)
    + CASE WHEN c > flagged THEN (c - flagged) * ln((c - flagged) / (c - expected)) ELSE 0 END ELSE 0 END, 4) AS score FROM expected
)
SELECT cell, radius, messages, flagged, expected, score
FROM (SELECT *, row_number() OVER (PARTITION BY cell ORDER BY score DESC, radius) AS k FROM scored) WHERE k = 1
"""
