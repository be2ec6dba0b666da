"""Connected groups of cells by iterative min-label propagation.

Every node starts labelled with its own id; each round a node takes the
smallest label among its neighbours (itself included) and then jumps to the
label of that label, which shortens long chains quickly. At the fixpoint all
nodes of a group carry the smallest id in it. Rounds are joins and
aggregations on DataFrames. Each round reads the previous labels twice, so
the labels are written with ``checkpoint()`` (in the folder the session names
in ``spark.checkpoint.dir``) every round; otherwise the plan would double in
size from round to round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.sources.storage import ensure_checkpoint_dir


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, group)``: ``group`` is the smallest node id connected to ``node``.

    ``nodes`` has a ``node`` column; ``edges`` has ``src, dst`` pairs between
    nodes, in both directions (pairs naming other ids are ignored).
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    ids = nodes.select("node").distinct()
    links = (
        edges.select("src", "dst")
        .join(ids.withColumnRenamed("node", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("node", "dst"), "dst", "left_semi")
        .unionByName(ids.select(F.col("node").alias("src"), F.col("node").alias("dst")))
        .distinct()
        .checkpoint(eager=True)
    )
    labels = ids.select("node", F.col("node").alias("group")).checkpoint(eager=True)
    while True:
        seen = links.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(F.min("group").alias("group"))
        seen = seen.withColumnRenamed("src", "node")
        jumped = (
            seen.alias("a")
            .join(seen.alias("b"), F.col("a.group") == F.col("b.node"))
            .select(F.col("a.node").alias("node"), F.least(F.col("a.group"), F.col("b.group")).alias("group"))
        )
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.join(labels, ["node", "group"], "left_anti").count()
        labels = jumped
        if changed == 0:
            return labels
