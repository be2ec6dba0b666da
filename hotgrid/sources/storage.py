"""Where jobs keep their state, and small file-system helpers.

Streaming checkpoints, serving-table snapshots and quarantine tables live
under the folder the session names in ``spark.checkpoint.dir``: on a cluster
that is a shared folder every executor and a restarted driver can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` under the state root."""
    return f"{state_root(spark)}/hotgrid/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and fs.getFileStatus(p).isFile()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively; callers only pass folders they wrote in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename the folder ``path``, which the caller wrote in the same run, to ``to``, whose parent is made if it is missing."""
    fs, source = _fs(spark, path)
    _, target = _fs(spark, to)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {path} to {to}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the state root when the context has no checkpoint folder yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{state_root(spark)}/rdd-checkpoints")


def _complete_attempt(spark: SparkSession, path: str) -> str | None:
    """The first folder in ``path`` that holds Spark's ``_SUCCESS`` marker."""
    attempts = sorted(f"{path}/{name}" for name in list_children(spark, path))
    return next((attempt for attempt in attempts if exists(spark, f"{attempt}/_SUCCESS")), None)


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet into ``path`` unless a complete copy is there already.

    For per-batch outputs that a replayed micro-batch would write again with
    the same rows. Each attempt has a folder of its own; what an interrupted
    one left is never read, nor deleted. Read with :func:`read_written`.
    """
    if not _complete_attempt(df.sparkSession, path):
        df.write.parquet(f"{path}/{uuid.uuid4().hex[:12]}")


def read_written(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """What :func:`write_once` wrote into the folders of ``root``, one complete copy of each."""
    found = [_complete_attempt(spark, f"{root}/{name}") for name in list_children(spark, root)]
    paths = [path for path in found if path]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the state root and read it back.

    Cuts the lineage with a copy that outlives lost executors, and gives the
    optimizer true sizes for the joins that follow.
    """
    path = new_job_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
