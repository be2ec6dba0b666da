"""The message topic: reading it as a stream and publishing messages to it.

With a Kafka connector on the classpath, ``format="kafka"`` reads and writes
the live topic (``kafka.bootstrap.servers``, ``subscribe`` / ``topic``
options). Without one, a folder of Parquet files stands in for the topic,
with the same ``key, value`` columns a Kafka sink expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.sources.tables import WIRE_SCHEMA


def as_topic_records(df: DataFrame, value: str = "value") -> DataFrame:
    """``key BINARY`` (always null, as the publisher never sets it) and ``value BINARY``."""
    return df.select(F.lit(None).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"))


def publish(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Publish each row's ``value`` as one message with a null key.

    ``fmt="kafka"`` sends to the topic named in ``options["topic"]`` through
    ``kafka.bootstrap.servers``; any file format writes the messages to the
    new folder ``target`` (an existing one is an error, never replaced). The
    same rows always give the same messages.
    """
    out = as_topic_records(df).write.options(**(options or {}))
    if fmt == "kafka":
        out.format("kafka").save()
    else:
        out.format(fmt).save(target)


def replay(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Send landed records into a topic that starts empty, each to its own partition with its key.

    ``messages`` has ``topic_partition, position, broker_ts, record_key,
    payload``. In a Kafka topic (``options`` as in :func:`publish`) one sender
    passes each partition's records on in order of ``position``, since the broker keeps the
    order of arrival; the broker stamps its own time, so the record's time
    travels in the header ``broker_ts``, in microseconds. A file topic keeps place and time as columns.
    """
    columns = [F.col("topic_partition").alias("partition"), F.col("record_key").alias("key"), F.col("payload").alias("value")]
    if fmt == "kafka":
        time = F.struct(F.lit("broker_ts").alias("key"), F.unix_micros("broker_ts").cast("string").cast("binary").alias("value"))
        ordered = messages.repartition("topic_partition").sortWithinPartitions("topic_partition", "position")
        ordered.select(*columns, F.array(time).alias("headers")).write.format(fmt).options(**(options or {})).save()
    else:
        messages.select(*columns, "position", F.col("broker_ts").alias("timestamp")).write.format(fmt).options(**(options or {})).save(target)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """The live topic as a stream with the landed table's schema (requires the Kafka connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("record_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
        F.col("topic"),
    )


def landed_from_messages(messages: DataFrame, topic: str = "geo-posts", partition: int = 0) -> DataFrame:
    """Published messages as landed records of one partition, offset = ``seq`` (for round trips)."""
    return messages.select(
        F.lit(partition).cast("int").alias("topic_partition"),
        F.col("seq").cast("bigint").alias("record_offset"),
        F.timestamp_seconds(F.lit(0)).alias("broker_ts"),
        F.lit(None).cast("binary").alias("record_key"),
        F.col("value").cast("binary").alias("payload"),
        F.lit(topic).alias("topic"),
    ).select(*[f.name for f in WIRE_SCHEMA.fields])
