"""The prefix trie of a set of conversations, with totals of every subtree.

A node stands for the conversations that begin with the same turns. It shows
where a cache of shared openings would save work: a node's text is computed once
for all its conversations instead of once for each.

A prefix is named by a 128-bit digest, the exclusive or of the digests of its
turns with their places. So prefixes are running sums: a long conversation is cut
into stretches that are summed apart. From then on a node is named by its
smallest conversation and its depth.

Totals come from centroid decomposition. The trees below the root are components.
A component is split at its centroid, the deepest node that holds half of its
weight or more: the total of what hangs on the centroid is added to every node on
the path from there to the component's top, and the parts left are components of
half the weight at most. So even a very long chain is rolled up in a few passes. Heavy
components are split by joins over all tasks at once, the others within a task.

Null roles and texts count as empty. Turns are ordered by number, null first, then by role
and digest. Rows without a conversation id are left out. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.ordering import number_in_order
from hotgrid.sources.storage import saved

# Turns of a conversation that are summed up in one go.
STRETCH = 1024
# Weight up to which a component is rolled up within a task: the turns of its conversations, deeper ones counted again.
LIGHT = 20_000
# Conversation ids that are joined into one text before a node's texts meet.
IDS_TOGETHER = 8192

NODE = ["conv_id", "depth"]
ADDED = "conv_id bigint, depth bigint, leaves bigint, saved bigint"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, number, turn_a, turn_b, n_chars)``: turns numbered from 1, with their digest and length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.xxhash64(role, text).alias("turn_a"),
        F.xxhash64(text, F.length(role), role).alias("turn_b"),
        F.length(text).cast("bigint").alias("n_chars"),
    )
    numbered = number_in_order(turns, ["conv_id"], ["conv_id", "turn", "role", "turn_a", "turn_b"])
    return numbered.select("conv_id", "number", "turn_a", "turn_b", "n_chars")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the digest of the prefix it ends (``_a, _b``), that of its parent, and ``left``, the turns from here on."""
    placed = turns.select(
        "conv_id",
        F.col("number").alias("depth"),
        F.expr(f"(number - 1) div {STRETCH}").alias("_stretch"),
        F.xxhash64("number", "turn_a", "turn_b").alias("_own_a"),
        F.xxhash64("turn_b", "number", "turn_a").alias("_own_b"),
        "n_chars",
    )
    so_far = Window.partitionBy("conv_id", "_stretch").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy("conv_id", "_stretch").agg(F.bit_xor("_own_a").alias("_a"), F.bit_xor("_own_b").alias("_b"), F.max("depth").alias("_last"))
    earlier = stretches.select(
        "conv_id",
        "_stretch",
        F.coalesce(F.bit_xor("_a").over(before), F.lit(0)).alias("_before_a"),
        F.coalesce(F.bit_xor("_b").over(before), F.lit(0)).alias("_before_b"),
        F.max("_last").over(Window.partitionBy("conv_id")).alias("_length"),
    )
    summed = placed.withColumns({"_sum_a": F.bit_xor("_own_a").over(so_far), "_sum_b": F.bit_xor("_own_b").over(so_far)})
    a, b = F.col("_sum_a").bitwiseXOR(F.col("_before_a")), F.col("_sum_b").bitwiseXOR(F.col("_before_b"))
    return summed.join(earlier, ["conv_id", "_stretch"]).select(
        "conv_id",
        "depth",
        a.alias("_a"),
        b.alias("_b"),
        a.bitwiseXOR(F.col("_own_a")).alias("_up_a"),
        b.bitwiseXOR(F.col("_own_b")).alias("_up_b"),
        "n_chars",
        (F.col("_length") - F.col("depth") + 1).alias("left"),
    )


def _nodes_and_places(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes below the root, and for each place in a conversation the node there and its parent.

    Nodes: ``conv_id, depth, parent, n_convs, weight, own_saved``. Places: ``at_conv, at_depth, conv_id, parent, left``.
    """
    prefixes = saved(_prefixes(turns), "conversation-prefixes")
    found = saved(
        prefixes.groupBy("depth", "_a", "_b").agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.sum("left").alias("weight"),
            F.min("n_chars").alias("n_chars"),
            F.min("_up_a").alias("_up_a"),
            F.min("_up_b").alias("_up_b"),
        ),
        "trie-prefixes",
    )
    above = found.select((F.col("depth") + 1).alias("depth"), F.col("_a").alias("_up_a"), F.col("_b").alias("_up_b"), F.col("conv_id").alias("parent"))
    named = saved(found.join(above, ["depth", "_up_a", "_up_b"], "left"), "trie-nodes")
    names = named.select("depth", "_a", "_b", F.col("conv_id").alias("_node"), "parent")
    places = prefixes.select("conv_id", "depth", "_a", "_b", "left").join(names, ["depth", "_a", "_b"])
    places = places.select(F.col("conv_id").alias("at_conv"), F.col("depth").alias("at_depth"), F.col("_node").alias("conv_id"), "parent", "left")
    nodes = named.select(*NODE, "parent", "n_convs", "weight", ((F.col("n_convs") - 1) * F.col("n_chars")).alias("own_saved"))
    return nodes, saved(places, "trie-places")


def roll_up(rows: list[tuple[int, int, int | None, int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """``(conv_id, depth, leaves, saved)`` totals of the subtrees of components, by centroid decomposition.

    ``rows`` are ``(conv_id, depth, parent, weight, leaves, saved)``; a node whose parent isn't there is a component's top.
    """
    at = {row[:2]: i for i, row in enumerate(rows)}
    up = [at.get((row[2], row[1] - 1), -1) for row in rows]
    weight, total = [row[3] for row in rows], [[0, 0] for _ in rows]
    below: dict[int, set[int]] = defaultdict(set)
    for i, parent in enumerate(up):
        below[parent].add(i)
    tops = list(below.pop(-1, ()))
    while tops:
        top = tops.pop()
        centroid = top
        while below[centroid]:
            heaviest = max(below[centroid], key=weight.__getitem__)
            if 2 * weight[heaviest] < weight[top]:
                break
            centroid = heaviest
        leaves, kept, reached = 0, 0, [centroid]
        while reached:
            node = reached.pop()
            leaves, kept = leaves + rows[node][4], kept + rows[node][5]
            reached.extend(below[node])
        node, cut = centroid, weight[centroid]
        while True:
            total[node][0] += leaves
            total[node][1] += kept
            weight[node] -= cut
            if node == top:
                break
            node = up[node]
        if centroid != top:
            below[up[centroid]].discard(centroid)
            tops.append(top)
        tops.extend(below.pop(centroid))
    return ((row[0], row[1], *sums) for row, sums in zip(rows, total))


def subtree_totals(nodes: DataFrame, places: DataFrame) -> DataFrame:
    """``(conv_id, depth, leaves, saved)``: the sums of ``leaves`` and ``own_saved`` over each node's subtree."""
    component = ["top_conv", "top_depth"]

    def place(alias: str) -> DataFrame:
        return places.select("at_conv", "at_depth", F.col("conv_id").alias(f"{alias}_conv"), F.col("parent").alias(f"{alias}_parent"))

    first = place("top").where("at_depth = 1").select(F.col("at_conv").alias("conv_id"), "top_conv")
    rest = saved(nodes.join(first, "conv_id").withColumn("top_depth", F.lit(1).cast("bigint")), "trie-components")
    light, added = [], []
    while True:
        tops = saved(rest.where("conv_id = top_conv and depth = top_depth").select(*component, F.col("weight").alias("_all")).where(F.col("_all") > LIGHT), "heavy-components")
        light.append(rest.join(tops, component, "left_anti"))
        if tops.isEmpty():
            break
        heavy = rest.join(tops, component)
        deepest = F.min(F.struct("weight", (-F.col("depth")).alias("up"), "conv_id")).alias("_c")
        centroids = heavy.where("2 * weight >= _all").groupBy(*component).agg(deepest)
        centroids = saved(centroids.select(*component, F.col("_c.conv_id").alias("c_conv"), (-F.col("_c.up")).alias("c_depth"), F.col("_c.weight").alias("c_weight")), "centroids")
        # A node hangs on the centroid if the node one below the centroid's depth in its conversation does.
        seen = heavy.drop("_all").join(centroids, component).withColumn("at_depth", F.col("c_depth") + 1)
        branch = place("branch").withColumnRenamed("at_conv", "conv_id")
        deeper = seen.where("depth > c_depth").join(branch, ["conv_id", "at_depth"], "left")
        others = seen.where("depth <= c_depth").withColumns({"branch_conv": F.lit(None).cast("bigint"), "branch_parent": F.lit(None).cast("bigint")})
        split = deeper.unionByName(others).withColumns({"_hangs": F.coalesce(F.col("branch_parent") == F.col("c_conv"), F.lit(False)), "_is_c": F.expr("conv_id = c_conv and depth = c_depth")})
        split = saved(split, "split-components")
        sums = split.where("_hangs or _is_c").groupBy(*component, "c_conv", "c_depth", "c_weight").agg(F.sum("leaves").alias("leaves"), F.sum("own_saved").alias("saved"))
        path = sums.join(places.drop("parent", "left"), F.col("at_conv") == F.col("c_conv")).where("at_depth between top_depth and c_depth")
        path = saved(path.select("conv_id", F.col("at_depth").alias("depth"), "leaves", "saved", "c_weight"), "centroid-paths")
        added.append(path.drop("c_weight"))
        parts = split.where("not _is_c").select(
            *nodes.columns, F.when(F.col("_hangs"), F.col("branch_conv")).otherwise(F.col("top_conv")).alias("top_conv"), F.when(F.col("_hangs"), F.col("at_depth")).otherwise(F.col("top_depth")).alias("top_depth")
        )
        lighter = parts.join(path.select(*NODE, "c_weight"), NODE, "left").withColumn("weight", F.col("weight") - F.coalesce("c_weight", F.lit(0)))
        rest = saved(lighter.drop("c_weight"), "trie-components")

    def run(table: pa.Table) -> pa.Table:
        rows = list(zip(*(table[c].to_pylist() for c in ("conv_id", "depth", "_up", "weight", "leaves", "own_saved"))))
        return pa.table(list(zip(*roll_up(rows))), ["conv_id", "depth", "leaves", "saved"])

    whole = saved(reduce(DataFrame.unionByName, light), "light-components")
    tasks = max(whole.count() // LIGHT, nodes.sparkSession.sparkContext.defaultParallelism)
    # A component's top has no parent in it, whatever hangs above.
    up = F.when(F.expr("depth > top_depth"), F.col("parent")).alias("_up")
    task = F.pmod(F.xxhash64(*component), F.lit(tasks)).alias("_task")
    rolled = whole.select(*NODE, up, "weight", "leaves", "own_saved", task).groupBy("_task").applyInArrow(run, ADDED)
    return reduce(DataFrame.unionByName, [*added, rolled]).groupBy(*NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def ids_digests(ends: DataFrame) -> DataFrame:
    """``(conv_id, depth, ends_sha256)``: the SHA-256 of each node's ids ``_end`` in order, separated by commas.

    Ids are joined into texts of bounded size first; a node's texts are then read in order, one at a time.
    """
    some = ends.groupBy(*NODE, F.expr(f"_end div {IDS_TOGETHER}").alias("_from")).agg(F.sort_array(F.collect_list("_end")).alias("_ids"))
    texts = some.select(*NODE, "_from", F.array_join(F.col("_ids").cast("array<string>"), ",").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, depth, text in zip(*(column.to_pylist() for column in batch.columns)):
                if (conv_id, depth) == now:
                    digest.update(b",")
                else:
                    if now:
                        done.append((*now, digest.hexdigest()))
                    now, digest = (conv_id, depth), hashlib.sha256()
                digest.update(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*now, digest.hexdigest())], [*NODE, "ends_sha256"])

    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "_from").select(*NODE, "_text")
    return ordered.mapInArrow(run, "conv_id bigint, depth bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``turns`` (as from :func:`ordered_turns`).

    ``conversations`` has the distinct ``conv_id`` of all conversations, those without turns included. Columns:
    ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens`` (characters that need not be
    computed again in the node's subtree) and ``ends_sha256`` (of the ids of conversations that end at the node).
    """
    smallest = conversations.agg(F.min("conv_id")).first()[0]
    nodes, places = _nodes_and_places(turns)
    children = saved(nodes.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children")).where("depth > 0"), "trie-children")
    nodes = saved(nodes.join(children, NODE, "left").withColumn("leaves", F.col("n_children").isNull().cast("bigint")), "trie-leaves")
    totals = subtree_totals(nodes.drop("n_convs", "n_children"), places)
    # Below the root, whose parent-less trees are its children.
    parent = F.when(F.col("depth") == 1, F.lit(smallest)).otherwise(F.col("parent")).cast("bigint").alias("parent_conv_id")
    below = saved(nodes.drop("leaves").join(totals, NODE).select(*NODE, parent, "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "leaves", "saved"), "trie-totals")
    trees = below.where("depth = 1").select(F.lit(0).alias("n_convs"), F.lit(1).alias("n_children"), "leaves", "saved")
    members = conversations.select(F.lit(1).alias("n_convs"), F.lit(0).alias("n_children"), F.lit(0).alias("leaves"), F.lit(0).alias("saved"))
    root = trees.unionByName(members).agg(*[F.sum(c).alias(c) for c in trees.columns]).where("n_convs > 0").select(
        F.lit(smallest).cast("bigint").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        "n_convs", "n_children", F.greatest("leaves", F.lit(1)).alias("leaves"), "saved",
    )
    silent = conversations.join(places.where("at_depth = 1").select(F.col("at_conv").alias("conv_id")), "conv_id", "left_anti")
    ends = places.where("left = 1").select("conv_id", F.col("at_depth").alias("depth"), F.col("at_conv").alias("_end"))
    ends = ends.unionByName(silent.select(F.lit(smallest).cast("bigint").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"), F.col("conv_id").alias("_end")))
    none = F.lit(hashlib.sha256().hexdigest())
    return below.unionByName(root).join(ids_digests(ends), NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
