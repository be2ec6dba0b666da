"""Dense areas of any shape: points with many others close by, joined through those close to each other.

Which points are close is settled for rectangles of points at a time. Each knows the bounds of its points, so
between two of them either all pairs are close, or none, or it is open. Only open pairs are divided, down to single
positions, and only for rectangles whose count of close points is still in doubt. So a crowded spot costs no more than
a sparse one, and no step compares all points of a group with each other.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil, floor, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.components import connected_groups
from hotgrid.sources.storage import saved

# Places further out than this many of the largest rectangles share the outermost ones.
OUTERMOST = 1 << 30
# Rectangles are divided until about this many positions would be left in each if they were spread evenly.
POSITIONS_LEFT = 1000


def _layer(points: DataFrame, depth: int, deepest: int) -> DataFrame:
    """The rectangles of one depth as ``up_x, up_y`` (the one around) and ``node``; below the deepest, each position is one."""

    def at(column: str, level: int) -> Column:
        return F.shiftright(column, deepest - max(level, 0))

    key = (F.col("x"), F.col("y")) if depth > deepest else (at("ix", depth), at("iy", depth))
    bounds = [f(c).alias(f"{c}_{f.__name__}") for c in ("x", "y") for f in (F.min, F.max)]
    grouped = points.groupBy(at("ix", depth - 1).alias("up_x"), at("iy", depth - 1).alias("up_y"), key[0].alias("kx"), key[1].alias("ky"))
    return grouped.agg(*bounds, F.sum("n").alias("n")).select("up_x", "up_y", F.struct("kx", "ky", "x_min", "x_max", "y_min", "y_max", "n").alias("node"))


def _side(radius: float) -> float:
    """The side of the largest rectangles: all points in one are close, and a power of two keeps divisions exact."""
    return 2.0 ** floor(log2(radius) - 0.5)


def _first_pairs(points: DataFrame, radius: float, deepest: int) -> DataFrame:
    """``a, b``: the largest rectangles with those around them, themselves included."""
    reach = ceil(radius / _side(radius))
    nodes = _layer(points, 0, deepest).select("node")
    steps = [F.struct((F.col("node.kx") + i).alias("kx"), (F.col("node.ky") + j).alias("ky")) for i in range(-reach, reach + 1) for j in range(-reach, reach + 1)]
    around = nodes.select(F.col("node").alias("a"), F.explode(F.array(*steps)).alias("_at"))
    others = nodes.select(F.col("node").alias("b"), F.struct("node.kx", "node.ky").alias("_at"))
    return around.join(others, "_at").drop("_at")


def _judged(pairs: DataFrame, radius: float) -> DataFrame:
    """``pairs`` that may have close points, with ``all_close``."""

    def squares(distance: Callable[..., Column]) -> Column:
        x, y = (distance(*[F.col(f"{side}.{c}_{end}") for side in "ab" for end in ("min", "max")]) for c in "xy")
        return x * x + y * y

    least = squares(lambda a0, a1, b0, b1: F.greatest(a0 - b1, b0 - a1, F.lit(0.0)))
    most = squares(lambda a0, a1, b0, b1: F.greatest(a1 - b0, b1 - a0))
    return pairs.where(least <= radius**2).withColumn("all_close", most <= radius**2)


def _divided(pairs: DataFrame, points: DataFrame, depth: int, deepest: int) -> DataFrame:
    """``pairs`` of rectangles of ``depth`` as pairs of those inside them; other columns are kept."""
    inside = _layer(points, depth + 1, deepest)
    for side in "ab":
        inner = inside.select(F.col("up_x").alias("_x"), F.col("up_y").alias("_y"), F.col("node").alias("_node"))
        same = (F.col(f"{side}.kx") == F.col("_x")) & (F.col(f"{side}.ky") == F.col("_y"))
        pairs = pairs.join(inner, same).withColumn(side, F.col("_node")).drop("_x", "_y", "_node")
    return pairs


def central_points(points: DataFrame, need: int, radius: float, deepest: int) -> DataFrame:
    """The ``points`` with at least ``need`` records close by, their own included."""
    pairs, found = _first_pairs(points, radius, deepest).withColumn("sure", F.lit(0).cast("bigint")), []
    for depth in range(deepest + 2):
        judged = saved(_judged(pairs, radius), "close-rectangles")
        totals = judged.groupBy("a.kx", "a.ky").agg(
            (F.max("sure") + F.sum(F.when(F.col("all_close"), F.col("b.n")).otherwise(0))).alias("_sure"),
            F.sum(F.when(~F.col("all_close"), F.col("b.n")).otherwise(0)).alias("_open"),
        )
        totals = saved(totals.withColumnsRenamed({"kx": "_kx", "ky": "_ky"}), "close-counts")
        key = ("x", "y") if depth > deepest else [F.shiftright(c, deepest - depth) for c in ("ix", "iy")]
        x, y = (F.col(k) if isinstance(k, str) else k for k in key)
        found.append(points.join(totals.where(F.col("_sure") >= need), (x == F.col("_kx")) & (y == F.col("_ky")), "left_semi"))
        doubtful = totals.where((F.col("_sure") < need) & (F.col("_sure") + F.col("_open") >= need))
        if depth > deepest or doubtful.isEmpty():
            break
        left = judged.where("not all_close").join(doubtful, (F.col("a.kx") == F.col("_kx")) & (F.col("a.ky") == F.col("_ky")))
        pairs = _divided(left.select("a", "b", F.col("_sure").alias("sure")), points, depth, deepest)
    return reduce(DataFrame.unionByName, found)


def close_groups(points: DataFrame, radius: float, deepest: int) -> DataFrame:
    """``points`` with ``group``, the same for all that are connected through close ones."""

    def name(x: Column, y: Column) -> Column:
        return x * (1 << 32) + y

    pairs = _first_pairs(points, radius, deepest).where("a.kx < b.kx or a.kx = b.kx and a.ky < b.ky")
    pairs, links = pairs.withColumns({end: name(F.col(f"{side}.kx"), F.col(f"{side}.ky")) for end, side in (("src", "a"), ("dst", "b"))}), []
    for depth in range(deepest + 2):
        judged = saved(_judged(pairs, radius), "close-rectangles")
        links.append(judged.where("all_close").select("src", "dst").distinct())
        left = judged.join(links[-1], ["src", "dst"], "left_anti")
        if depth > deepest or left.isEmpty():
            break
        pairs = _divided(left.select("a", "b", "src", "dst"), points, depth, deepest)
    linked = reduce(DataFrame.unionByName, links)
    placed = points.withColumn("node", name(F.shiftright("ix", deepest), F.shiftright("iy", deepest)))
    both = linked.unionByName(linked.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return placed.join(connected_groups(placed.select("node"), both), "node").drop("node")


def dense_positions(records: DataFrame, radius: float, per_mille: int, carry: list[Column]) -> DataFrame:
    """The positions in dense areas: ``x, y, n`` (records there), the aggregates ``carry`` over them, and ``group``, one value per area.

    ``records`` has finite ``x, y``. A record is central if at least ``per_mille`` of a thousand records are within
    ``radius`` of it, itself included; areas are central records connected through ones within ``radius``.
    """
    positions = saved(records.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), *carry), "positions")
    total, places = positions.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    deepest = max(0, ceil(log(max(places, 1) / POSITIONS_LEFT, 4)))
    far = OUTERMOST * _side(radius)
    index = [F.floor(F.least(F.greatest(c, F.lit(-far)), F.lit(far)) / _side(radius) * (1 << deepest)).alias(f"i{c}") for c in ("x", "y")]
    points = positions.select("*", *index)
    central = saved(central_points(points, -(-per_mille * total // 1000), radius, deepest), "central-positions")
    return close_groups(central, radius, deepest).drop("ix", "iy")
