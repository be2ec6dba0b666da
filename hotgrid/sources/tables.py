"""Typed readers for the workload's tables.

Every table is read with a fixed schema (no inference), so a missing or
retyped column fails at read time instead of mid-job, and Parquet column
pruning and filter pushdown apply as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotgrid.operators.ordering import number_in_order
from hotgrid.sources.storage import is_file

# The default size of a split: what one task reads of a file.
SPLIT_BYTES = 128 << 20

# The message topic as landed: one row per record read, at least once.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("record_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("topic", T.StringType()),
    ]
)
# The publisher's corpus, one raw CSV line per row.
CORPUS_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)
# The watch list, one phrase per row, numbered from 1.
PHRASE_SCHEMA = T.StructType(
    [T.StructField("phrase_id", T.LongType()), T.StructField("phrase", T.StringType())]
)
# The legacy serving table, with 32-bit float columns.
LEGACY_COUNTS_SCHEMA = T.StructType(
    [T.StructField("cell", T.FloatType()), T.StructField("count", T.FloatType())]
)
# Positions waiting to be published.
POINTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)
# The typed serving table.
COUNTS_SCHEMA = T.StructType(
    [T.StructField("cell", T.IntegerType()), T.StructField("count", T.LongType())]
)

SCHEMAS = {
    "wire_records": WIRE_SCHEMA,
    "corpus_lines": CORPUS_SCHEMA,
    "watch_phrases": PHRASE_SCHEMA,
    "stored_counts": LEGACY_COUNTS_SCHEMA,
    "publish_points": POINTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def _spread_out(df: DataFrame, cores: int) -> DataFrame:
    # Passing the payload through an expression on the task number (always
    # true) makes it non-deterministic to the optimizer, so filters on the
    # parsed payload stay above the exchange and run on every core.
    return df.repartition(cores).withColumn("payload", F.when(F.spark_partition_id() >= 0, F.col("payload")))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan smaller than one split over the cluster's cores.

    Parsing and matching run before the first shuffle, in the scan's tasks.
    A small table may be one row group, which one task reads however many
    splits the scan has, so it is round-robin repartitioned over the default
    parallelism first; a large table arrives in many splits and is returned
    unchanged, with no extra shuffle.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return _spread_out(df, df.sparkSession.sparkContext.defaultParallelism) if size < SPLIT_BYTES else df


def stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream with the fixed schema of ``name``.

    ``path`` is a folder of Parquet files that grows over time, or a single
    ``.parquet`` file, which is streamed through a filter on its folder and,
    being one split, spread over the cores like :func:`spread` (the landed
    topic only). ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, base = path.rpartition("/")
        stream = reader.option("pathGlobFilter", base).parquet(folder)
        if "payload" in stream.columns:
            return _spread_out(stream, spark.sparkContext.defaultParallelism)
        return stream
    return reader.parquet(path)


def read_phrase_lines(spark: SparkSession, path: str) -> DataFrame:
    """A watch list kept as a text file, one phrase per line, as ``(phrase_id, phrase)``.

    Lines are numbered from 1 in file order. Nothing is trimmed; a single
    final line break does not make an empty phrase (which would match every
    text). The list is one small file, read whole to keep its line order.
    """
    text = spark.read.text(path, wholetext=True).select(
        F.regexp_replace("value", r"\r?\n\z", "").alias("value")
    )
    lines = text.select(F.posexplode(F.split("value", r"\r?\n")).alias("pos", "phrase"))
    return lines.select((F.col("pos") + 1).cast("bigint").alias("phrase_id"), "phrase")


def read_corpus_text(spark: SparkSession, path: str) -> DataFrame:
    """A corpus kept as text files, one CSV line per row, as ``(line_no, line)`` numbered from 0.

    Every line is kept (a header is data). Lines are ordered by file, by the
    byte offset of the split that read them and by their position in the
    split, then numbered densely with the skew-safe ordered numbering, so
    large files are read in parallel and the numbers still follow file order.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )
    numbered = number_in_order(raw, [], ["_file", "_split", "_row"], "_n")
    return numbered.select((F.col("_n") - 1).alias("line_no"), "line")
