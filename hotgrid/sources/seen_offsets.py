"""Which records of a topic were handled already, as ranges of offsets.

A topic that lands at least once brings some records again, in any later
micro-batch. What is kept to recognise them are the merged ranges of offsets
seen in each topic partition: one row as long as offsets follow on, one more for
every gap. So it grows with the gaps in the topic, not with its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.sources.serving_table import ServingTable

RANGE_SCHEMA = "topic_partition int, first bigint, last bigint"
# Offsets are put in order, and looked up, in blocks of this many, so a busy partition is shared by many tasks.
BLOCK = 1 << 16
BLOCK_OF = f"record_offset div {BLOCK}"


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or follow on from each other as one."""
    earlier = Window.partitionBy("topic_partition").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("topic_partition").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    apart = ranges.withColumn("_new", F.coalesce(F.col("first") > F.max("last").over(earlier) + 1, F.lit(True)).cast("int"))
    groups = apart.withColumn("_group", F.sum("_new").over(upto)).groupBy("topic_partition", "_group")
    return groups.agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_group")


def offset_ranges(records: DataFrame) -> DataFrame:
    """The ranges of offsets that occur in ``records``."""
    offsets = records.select("topic_partition", "record_offset", F.expr(BLOCK_OF).alias("_block")).distinct()
    number = F.row_number().over(Window.partitionBy("topic_partition", "_block").orderBy("record_offset"))
    runs = offsets.withColumn("_run", F.col("record_offset") - number).groupBy("topic_partition", "_block", "_run")
    return merged_ranges(runs.agg(F.min("record_offset").alias("first"), F.max("record_offset").alias("last")).drop("_block", "_run"))


class SeenOffsets:
    """The offsets that micro-batches brought, kept by batch id so that a batch can be handled again."""

    def __init__(self, spark: SparkSession, root: str):
        schema = spark.createDataFrame([], RANGE_SCHEMA).schema
        self.table = ServingTable(spark, root, ["topic_partition"], schema)

    def unseen(self, rows: DataFrame, batch: DataFrame, version: int) -> DataFrame:
        """``rows`` derived from ``batch`` without those of records that an earlier batch had; notes what this batch had.

        ``rows`` keep the record key. Repeats within the batch are left to the caller.
        """
        before, ranges = self.table.read_before(version), offset_ranges(batch).persist()
        try:
            if version not in self.table.versions():
                self.table.replace(merged_ranges(before.unionByName(ranges)), version)
            spans = ranges.groupBy("topic_partition").agg(F.min("first").alias("_low"), F.max("last").alias("_high")).collect()
        finally:
            ranges.unpersist()
        if not spans:
            return rows
        # One row per topic partition: what this batch spans, to leave out all earlier ranges beside it.
        low = F.create_map(*[F.lit(x) for s in spans for x in (s.topic_partition, s["_low"])])[F.col("topic_partition")]
        high = F.create_map(*[F.lit(x) for s in spans for x in (s.topic_partition, s["_high"])])[F.col("topic_partition")]
        known = before.select("topic_partition", F.greatest("first", low).alias("first"), F.least("last", high).alias("last")).where("first <= last")
        if known.isEmpty():
            return rows
        blocks = F.explode(F.sequence(F.expr(f"first div {BLOCK}"), F.expr(f"last div {BLOCK}"))).alias("_block")
        known = known.select(F.col("topic_partition").alias("_partition"), "first", "last", blocks)
        same = (F.col("topic_partition") == F.col("_partition")) & (F.expr(BLOCK_OF) == F.col("_block"))
        return rows.join(known, same & F.col("record_offset").between(F.col("first"), F.col("last")), "left_anti")
