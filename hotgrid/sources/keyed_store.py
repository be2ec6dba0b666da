"""Counts in a table that the caller names: created if absent, upserted by key, and read back.

The table can be in any catalog of the session. Some providers, such as
Cassandra, replace a row when one with the same key is appended. For the others
every row carries the time it was written and readers take the newest of a
key; those tables grow with every change. Values are absolute, so after a crash
they can be sent again without harm.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITTEN = "written_ns"


@dataclass(frozen=True)
class KeyedStore:
    """The table ``name`` (``[catalog.]namespace.table``) with one ``count`` per ``cell``.

    ``location`` is the folder of a new table in a catalog that keeps files; without it the catalog decides.
    """

    spark: SparkSession
    name: str
    provider: str = "parquet"
    replaces_by_key: bool = False
    location: str | None = None

    def create(self, start: DataFrame | None = None) -> None:
        """Create namespace and table if absent. ``start`` fills an empty table; rows that are there stay."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name.rpartition('.')[0]}")
        columns = "cell INT, count BIGINT" + ("" if self.replaces_by_key else f", {WRITTEN} BIGINT")
        by_key = " PARTITIONED BY (cell)" if self.replaces_by_key else ""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING {self.provider}{by_key}{where}")
        if start is not None and self.read().isEmpty():
            self.upsert(start)

    def upsert(self, changes: DataFrame) -> None:
        """Set the counts of the cells in ``changes``; the others stay."""
        rows = changes.select("cell", "count")
        if not self.replaces_by_key:
            rows = rows.withColumn(WRITTEN, F.lit(time.time_ns()))
        rows.write.format(self.provider).mode("append").saveAsTable(self.name)

    def read(self) -> DataFrame:
        """One row per cell with its present count."""
        # A streaming query writes in a session of its own; this one may still know the files from before.
        self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name)
        if self.replaces_by_key:
            return rows.select("cell", "count")
        return rows.groupBy("cell").agg(F.max_by("count", WRITTEN).alias("count"))
