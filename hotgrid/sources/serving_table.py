"""The serving table: absolute values upserted by key, safe to replay.

Plain Parquet has no in-place upsert, so the table is a series of complete
snapshots under one root, each written once into a folder of its own::

    <root>/base.<id>/                     optional starting rows (e.g. a legacy table)
    <root>/v=00000000000000000007.<id>/   the table after version 7

``upsert(changes, version)`` merges the changed keys into the newest complete
snapshot older than ``version`` and writes a new folder for ``version``. A
folder is complete once Spark's ``_SUCCESS`` marker is written. A replayed
version that already has a complete folder is skipped; an attempt that died
mid-write leaves an incomplete folder that readers ignore, and the retry
writes a fresh one, so nothing is ever overwritten. Readers take, for the
newest version, its first complete folder. Versions are streaming batch ids,
which restart with a new checkpoint, so each root belongs to exactly one
checkpoint.

The tables kept this way are bounded by their key space (10,001 cells), so
rewriting a snapshot per micro-batch is cheap; each snapshot is written by as
many tasks as the shuffle on the key yields. Counts whose keys never stop
growing, such as cells x hours, go into :class:`SlicedCounts`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotgrid.sources import storage

SUCCESS = "_SUCCESS"
BASE = "base"
KEEP_SNAPSHOTS = 3
INDEX_SCHEMA = T.StructType([T.StructField("slice", T.LongType()), T.StructField("folder", T.StringType())])


class ServingTable:
    def __init__(self, spark: SparkSession, root: str, key: list[str], schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self._written: list[str] = []

    # ----------------------------------------------------------- snapshots
    def _complete(self, path: str) -> bool:
        return storage.exists(self.spark, f"{path}/{SUCCESS}")

    def _attempts(self) -> dict[str, list[str]]:
        """Complete folders by name stem (``base`` or ``v=<version>``), each list sorted."""
        found: dict[str, list[str]] = {}
        for name in sorted(storage.list_children(self.spark, self.root)):
            stem = name.split(".", 1)[0]
            if (stem == BASE or stem.startswith("v=")) and self._complete(f"{self.root}/{name}"):
                found.setdefault(stem, []).append(f"{self.root}/{name}")
        return found

    def versions(self) -> list[int]:
        """Versions with a complete snapshot, ascending."""
        return sorted(int(stem[2:]) for stem in self._attempts() if stem.startswith("v="))

    def _newest_before(self, version: int) -> str | None:
        attempts = self._attempts()
        older = sorted(int(stem[2:]) for stem in attempts if stem.startswith("v=") and int(stem[2:]) < version)
        if older:
            return attempts[f"v={older[-1]:020d}"][0]
        return attempts[BASE][0] if BASE in attempts else None

    def _read_path(self, path: str | None) -> DataFrame:
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def _fresh(self, stem: str) -> str:
        return f"{self.root}/{stem}.{uuid.uuid4().hex[:12]}"

    # -------------------------------------------------------------- public
    def read(self) -> DataFrame:
        """The newest complete snapshot (empty when nothing was written)."""
        return self._read_path(self._newest_before(2**62))

    def read_before(self, version: int) -> DataFrame:
        """The newest complete snapshot older than ``version`` (the base, or empty, when there is none)."""
        return self._read_path(self._newest_before(version))

    def seed(self, rows: DataFrame) -> None:
        """Write the starting rows once; a complete base is left untouched."""
        if BASE in self._attempts():
            return
        columns = [f.name for f in self.schema.fields]
        rows.select(*columns).repartition(*self.key).write.parquet(self._fresh(BASE))

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Replace the rows of the changed keys (absolute values) as snapshot ``version``."""
        if version in self.versions():
            return
        fresh = changes.select(*self.schema.names)
        self.replace(self.read_before(version).join(fresh.select(*self.key), self.key, "left_anti").unionByName(fresh), version)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as the whole table, snapshot ``version``."""
        target = self._fresh(f"v={version:020d}")
        rows.select(*self.schema.names).repartition(*self.key).write.parquet(target)
        self._written.append(target)
        self._prune()

    def _prune(self) -> None:
        """Drop this writer's own older snapshots, keeping the last few."""
        while len(self._written) > KEEP_SNAPSHOTS:
            storage.remove_tree(self.spark, self._written.pop(0))


class SlicedCounts:
    """Values per key in slices, of which a version writes only those it adds to.

    ``combine`` tells how two values of a column become one; a ``count`` is summed.

    ``slice_of`` is a SQL expression over the key that names the slice as a
    whole number, such as the day of an hour. A version's slices lie in one
    folder; an index, itself a serving table, holds the newest folder of every
    slice. The index is written last, so an interrupted or replayed version
    starts from the counts before it.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], schema: T.StructType, slice_of: str, combine: dict[str, Callable[[str], Column]] | None = None):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/slices"
        self.combine = combine or {"count": F.sum}
        self.index = ServingTable(spark, f"{root.rstrip('/')}/index", ["slice"], INDEX_SCHEMA)
        self.key = list(key)
        self.schema = schema
        self.slice_of = slice_of
        self._made: set[str] = set()
        self._replaced: list[list[str]] = []

    def versions(self) -> list[int]:
        return self.index.versions()

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{folder}" for folder in sorted(folders)])

    def read(self) -> DataFrame:
        """The counts after the newest complete version."""
        return self._read([row.folder for row in self.index.read().collect()])

    def read_before(self, version: int, slices: list[int]) -> DataFrame:
        """What ``slices`` held before ``version``."""
        return self._read([row.folder for row in self.index.read_before(version).where(F.col("slice").isin(slices)).collect()])

    def add(self, counts: DataFrame, version: int) -> None:
        """Add ``counts``, one row per key, to those of the versions before."""
        if version in self.versions():
            return
        slices = [row[0] for row in counts.select(F.expr(self.slice_of)).distinct().collect()]
        before = [row.folder for row in self.index.read_before(version).where(F.col("slice").isin(slices)).collect()]
        both = self._read(before).unionByName(counts.select(*self.schema.names)).withColumn("_slice", F.expr(self.slice_of))
        target = uuid.uuid4().hex[:12]
        summed = both.repartition("_slice").groupBy("_slice", *self.key).agg(*[f(c).alias(c) for c, f in self.combine.items()])
        summed.write.partitionBy("_slice").parquet(f"{self.root}/{target}")
        self.index.upsert(self.spark.createDataFrame([(k, f"{target}/_slice={k}") for k in slices], INDEX_SCHEMA), version)
        self._made.add(target)
        self._prune(before)

    def _prune(self, replaced: list[str]) -> None:
        """Drop this writer's own replaced slices once no kept index names them."""
        self._replaced.append([folder for folder in replaced if folder.split("/")[0] in self._made])
        if len(self._replaced) > KEEP_SNAPSHOTS:
            for folder in self._replaced.pop(0):
                storage.remove_tree(self.spark, f"{self.root}/{folder}")
