"""Publishing positions as wire messages, and the corpus work behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import cells as C
from hotgrid.operators.corpus import corpus_texts, encode_rows, inject_phrases, round_robin
from hotgrid.operators.flagging import Matcher, flagged_cells
from hotgrid.operators.messages import RECORD_KEY, distinct_records
from hotgrid.operators.ordering import number_in_order
from hotgrid.plans import inputs
from hotgrid.sources.storage import new_job_dir
from hotgrid.sources.tables import read_table
from hotgrid.sources.topic import landed_from_messages, publish, replay


def _texts(spark: SparkSession, folder: str, quoted: bool = False) -> DataFrame:
    return corpus_texts(read_table(spark, folder, "corpus_lines"), quoted=quoted)


def _assigned(spark: SparkSession, folder: str) -> DataFrame:
    return round_robin(read_table(spark, folder, "publish_points"), _texts(spark, folder))


def corpus_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Third comma-separated field of each corpus line, kept lines numbered densely."""
    return _texts(spark, folder)


def corpus_text_fields_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """Third field of each corpus line read as a quoted CSV record."""
    return _texts(spark, folder, quoted=True)


def round_robin_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each position to publish with the corpus text ``seq mod n``."""
    return _assigned(spark, folder).select("seq", "text_id", "text")


def _injected(spark: SparkSession, folder: str, drop_first_char: bool) -> DataFrame:
    return inject_phrases(_assigned(spark, folder), inputs.phrases(spark, folder), drop_first_char=drop_first_char)


def injected_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Round-robin texts with a watch phrase spliced into a fifth of them."""
    return _injected(spark, folder, False).select("seq", "phrase", "text")


def injected_texts_drop_first_char(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`injected_texts`, splicing the way the original producer did (losing the first character)."""
    return _injected(spark, folder, True).select("seq", "phrase", "text")


def encoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Positions with their round-robin texts encoded as wire messages, without injection."""
    return encode_rows(_assigned(spark, folder)).select("seq", "value")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return encode_rows(_injected(spark, folder, False))


def _written_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of :func:`_messages`, computed once and kept in the job's own folder."""
    messages, path = _messages(spark, folder), new_job_dir(spark, "messages")
    messages.write.parquet(path)
    return spark.read.schema(messages.schema).parquet(path)


def published_messages(
    spark: SparkSession, folder: str, target: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Publish every encodable position as a message with a null key and return what was sent.

    For a live topic, ``fmt="kafka"`` and ``options`` with
    ``kafka.bootstrap.servers`` and ``topic``.
    """
    messages = _written_messages(spark, folder).select("seq", "text_id", "phrase", "value")
    publish(messages, target or new_job_dir(spark, "published"), fmt, options)
    return messages


def replayed_records(
    spark: SparkSession, folder: str, target: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Send the landed topic back into a live one, unchanged and in order, and return what was sent.

    One message per record, unparsable ones included; ``position`` is its
    place in its partition of the new topic, from 0 without gaps.
    """
    columns = [*RECORD_KEY, "broker_ts", "record_key", "payload"]
    records = distinct_records(read_table(spark, folder, "wire_records").select(*columns))
    numbered = number_in_order(records, ["topic_partition"], ["topic_partition", "record_offset"], "position")
    numbered, path = numbered.withColumn("position", F.col("position") - 1), new_job_dir(spark, "replay")
    numbered.write.parquet(path)
    messages = spark.read.schema(numbered.schema).parquet(path)
    replay(messages, target or new_job_dir(spark, "replayed-topic"), fmt, options)
    return messages.select(*RECORD_KEY, "position", "broker_ts", "record_key", "payload")


def publish_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish positions, count what was published, and set it beside the counts expected from the positions.

    ``published`` reads the topic back and counts flagged messages per cell
    after parsing the wire values; ``expected`` counts them straight from the positions and spliced
    texts (with comma-spaces removed, as parsing does). ``agrees`` is true
    when the two halves fit together.
    """
    messages = _written_messages(spark, folder)
    topic = f"{new_job_dir(spark, 'round-trip')}/topic"
    publish(messages.select("value"), topic)
    return compare_published(spark, messages, topic, inputs.matcher(spark, folder))


def compare_published(spark: SparkSession, messages: DataFrame, topic: str, matcher: Matcher) -> DataFrame:
    """Counts per cell of the messages in ``topic`` beside those expected from ``messages``."""
    sent = spark.read.parquet(topic).select(F.monotonically_increasing_id().alias("seq"), "value")
    landed = landed_from_messages(sent)
    published = C.cell_counts(flagged_cells(landed, matcher)).withColumnRenamed("count", "published")
    direct = messages.select("seq", "x", "y", F.replace("text", F.lit(", "), F.lit("")).alias("text"))
    direct = matcher.keep_flagged(direct, ["seq"])
    expected = C.cell_counts(C.with_cell(direct).select("cell")).withColumnRenamed("count", "expected")
    both = published.join(expected, "cell", "full_outer")
    return both.select(
        "cell",
        F.coalesce("published", F.lit(0)).alias("published"),
        F.coalesce("expected", F.lit(0)).alias("expected"),
        F.coalesce(F.col("published") == F.col("expected"), F.lit(False)).alias("agrees"),
    )


_TEXTS = """
texts AS (
  SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS text_id, t AS text
  FROM (SELECT line_no, string_split(line, ',')[3] AS t FROM corpus_lines)
  WHERE t IS NOT NULL AND length(t) > 0
)"""

CORPUS_TEXT_FIELDS_SQL = "WITH" + _TEXTS + """
SELECT line_no, text_id, text FROM texts
"""

ROUND_ROBIN_TEXTS_SQL = "WITH" + _TEXTS + """
SELECT p.seq, t.text_id, t.text FROM publish_points p
JOIN texts t ON t.text_id = p.seq % (SELECT count(*) FROM texts)
"""

REPLAYED_RECORDS_SQL = """
SELECT topic_partition, record_offset, row_number() OVER (PARTITION BY topic_partition ORDER BY record_offset) - 1 AS position,
       broker_ts, record_key, payload
FROM (SELECT DISTINCT topic_partition, record_offset, broker_ts, record_key, payload FROM wire_records)
"""
