"""Audits of the landed topic: repeats, redeliveries, offset gaps, late records and per-partition summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.flagging import flagged_cells
from hotgrid.operators.messages import RECORD_KEY, classify_messages, distinct_records
from hotgrid.operators.ordering import prior_max
from hotgrid.operators.timeline import hour_start
from hotgrid.plans import inputs
from hotgrid.plans.sql_statements import FLAGGED_CTE, PARSED_CTE, RECORDS_CTE
from hotgrid.sources.storage import saved


def repeated_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads carried by two or more distinct records, with how many and when first seen.

    Payloads are counted by their SHA-256, so the shuffles carry digests, keys
    and times. One record of each repeated payload then gives its text; the
    list of those records is written first, so the join knows its true size.
    """
    recs = inputs.records(spark, folder).where(F.col("payload").isNotNull())
    keyed = distinct_records(recs.select(*RECORD_KEY, "broker_ts", F.unhex(F.sha2("payload", 256)).alias("_digest")))
    repeated = (
        keyed.groupBy("_digest")
        .agg(F.count(F.lit(1)).alias("records"), F.min("broker_ts").alias("first_ts"), F.min(F.struct(*RECORD_KEY)).alias("_one"))
        .where(F.col("records") >= 2)
        .select("_one.*", "records", "first_ts")
    )
    texts = recs.select(*RECORD_KEY, "payload").join(saved(repeated, "repeated-payloads"), RECORD_KEY)
    return distinct_records(texts).select(F.col("payload").cast("string").alias("payload"), "records", "first_ts")


def redelivered_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Records that landed more than once, with their number of landings."""
    return (
        inputs.records(spark, folder)
        .groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("landings"))
        .where(F.col("landings") > 1)
    )


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of offsets missing inside each partition's landed range.

    The largest earlier offset of a record's partition is the one before it;
    where the two aren't neighbours, the offsets between them are missing.
    """
    offsets = inputs.records(spark, folder).select(*RECORD_KEY).distinct().withColumn("_offset", F.col("record_offset"))
    paired = prior_max(offsets, ["topic_partition"], ["record_offset"], "_offset", "_before")
    return paired.where(F.col("record_offset") > F.col("_before") + 1).select(
        "topic_partition",
        (F.col("_before") + 1).alias("gap_start"),
        (F.col("record_offset") - 1).alias("gap_end"),
        (F.col("record_offset") - F.col("_before") - 1).alias("missing"),
    )


def _late(records: DataFrame) -> DataFrame:
    recs = distinct_records(records.select(*RECORD_KEY, "broker_ts"))
    with_prior = prior_max(recs, ["topic_partition"], ["record_offset"], "broker_ts", "_prior")
    late = with_prior.where(F.col("_prior") > F.col("broker_ts"))
    return late.select(
        *RECORD_KEY,
        "broker_ts",
        (F.unix_micros("_prior") - F.unix_micros("broker_ts")).alias("lateness_us"),
    )


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose timestamp is earlier than that of some record at a lower offset of the same partition."""
    return _late(inputs.records(spark, folder))


def late_flagged_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition and UTC hour: flagged records, how many came late, their share and the largest lateness.

    Shows what a watermark of a given length would drop.
    """
    records = inputs.records(spark, folder)
    flagged = flagged_cells(records, inputs.matcher(spark, folder), carry=("broker_ts",))
    judged = flagged.join(_late(records).select(*RECORD_KEY, "lateness_us"), RECORD_KEY, "left")
    per_hour = judged.groupBy("topic_partition", hour_start().alias("window_start")).agg(
        F.count(F.lit(1)).alias("flagged"),
        F.count("lateness_us").alias("late"),
        F.coalesce(F.max("lateness_us"), F.lit(0)).cast("bigint").alias("max_lateness_us"),
    )
    return per_hour.withColumn("late_share", F.col("late") / F.col("flagged"))


def partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: landings, records, offset and time ranges, late and unparsable records.

    One scan judges each payload where it is read; the shuffles carry keys, times and that verdict.
    """
    decoded = inputs.records(spark, folder).select(*RECORD_KEY, "broker_ts", F.col("payload").cast("string").alias("value"))
    judged = classify_messages(decoded).select(*RECORD_KEY, "broker_ts", F.col("reason").isNotNull().alias("reject"))
    records = judged.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("landings"), F.min("broker_ts").alias("broker_ts"), F.bool_or("reject").alias("reject")
    )
    with_prior = prior_max(records, ["topic_partition"], ["record_offset"], "broker_ts", "_prior")
    return with_prior.groupBy("topic_partition").agg(
        F.sum("landings").alias("landings"),
        F.count(F.lit(1)).alias("records"),
        F.min("record_offset").alias("min_offset"),
        F.max("record_offset").alias("max_offset"),
        F.min("broker_ts").alias("first_ts"),
        F.max("broker_ts").alias("last_ts"),
        F.count_if(F.col("_prior") > F.col("broker_ts")).alias("late"),
        F.count_if("reject").alias("rejects"),
    )


REPEATED_PAYLOADS_SQL = "WITH" + RECORDS_CTE + """
SELECT value AS payload, count(*) AS records, min(broker_ts) AS first_ts
FROM records WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

REDELIVERED_OFFSETS_SQL = """
SELECT topic_partition, record_offset, count(*) AS landings
FROM wire_records GROUP BY 1, 2 HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic_partition, record_offset FROM wire_records),
n AS (SELECT topic_partition, record_offset, lead(record_offset) OVER (PARTITION BY topic_partition ORDER BY record_offset) AS nxt FROM o)
SELECT topic_partition, record_offset + 1 AS gap_start, nxt - 1 AS gap_end, nxt - record_offset - 1 AS missing
FROM n WHERE nxt > record_offset + 1
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic_partition, record_offset, broker_ts FROM wire_records),
p AS (SELECT *, max(broker_ts) OVER (PARTITION BY topic_partition ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT topic_partition, record_offset, broker_ts, epoch_us(prior) - epoch_us(broker_ts) AS lateness_us
FROM p WHERE prior > broker_ts
"""

LATE_FLAGGED_SHARE_SQL = "WITH" + FLAGGED_CTE + """,
p AS (
  SELECT topic_partition, record_offset, epoch_us(max(broker_ts) OVER (PARTITION BY topic_partition ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(broker_ts) AS lateness
  FROM records
)
SELECT topic_partition, time_bucket(INTERVAL 1 HOUR, broker_ts) AS window_start, count(*) AS flagged,
       count(*) FILTER (WHERE lateness > 0) AS late, count(*) FILTER (WHERE lateness > 0) / count(*) AS late_share,
       coalesce(max(lateness) FILTER (WHERE lateness > 0), 0) AS max_lateness_us
FROM flagged JOIN p USING (topic_partition, record_offset) GROUP BY 1, 2
"""

PARTITION_SUMMARY_SQL = "WITH" + PARSED_CTE + """,
late AS (
  SELECT topic_partition, count(*) AS late FROM (
    SELECT topic_partition, broker_ts, max(broker_ts) OVER (PARTITION BY topic_partition ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM (SELECT DISTINCT topic_partition, record_offset, broker_ts FROM wire_records)
  ) WHERE prior > broker_ts GROUP BY 1
),
rej AS (
  SELECT r.topic_partition, count(*) AS rejects FROM records r
  LEFT JOIN parsed p USING (topic_partition, record_offset)
  WHERE p.record_offset IS NULL GROUP BY 1
)
SELECT w.topic_partition, count(*) AS landings, count(DISTINCT w.record_offset) AS records,
       min(w.record_offset) AS min_offset, max(w.record_offset) AS max_offset,
       min(w.broker_ts) AS first_ts, max(w.broker_ts) AS last_ts,
       coalesce(any_value(late.late), 0) AS late, coalesce(any_value(rej.rejects), 0) AS rejects
FROM wire_records w LEFT JOIN late USING (topic_partition) LEFT JOIN rej USING (topic_partition)
GROUP BY w.topic_partition
"""
