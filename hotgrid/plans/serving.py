"""Jobs around the serving table: backfill, migration, setup, audits and markers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import cells as C
from hotgrid.operators.flagging import flagged_cells, judged_records
from hotgrid.operators.matching import InlineMatcher
from hotgrid.operators.legacy import FLOAT_EXACT_LIMIT, float_spacing, invalid_rows, valid_counts
from hotgrid.operators.messages import RECORD_KEY, quarantined_records
from hotgrid.plans import inputs
from hotgrid.plans.hotspots import hotspot_counts
from hotgrid.plans.sql_statements import FLAGGED_CTE, STORED_CTE
from hotgrid.sources.serving_table import ServingTable
from hotgrid.sources.storage import ensure_checkpoint_dir, new_job_dir
from hotgrid.sources.tables import COUNTS_SCHEMA, read_table

BACKFILL_VERSION = 0


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_counts")


def backfill_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Count flagged records per cell over the whole landed topic and write the serving table.

    One pass judges every record: unparsable ones (with the reason) and
    flagged ones (with their cell) are kept, each once, and checkpointed; the
    quarantine table (``<root>/quarantine``) and the per-cell counts (64-bit,
    keyed by cell, a snapshot of the serving table at ``<root>/serving``) are
    both derived from that narrow copy, so the topic is read and parsed once.
    The serving table is read back and returned.
    """
    root = root or new_job_dir(spark, "backfill")
    matcher = inputs.matcher(spark, folder)
    if isinstance(matcher, InlineMatcher):
        ensure_checkpoint_dir(spark)
        judged = judged_records(inputs.records(spark, folder), matcher).checkpoint(eager=True)
        bad = judged.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "payload", "reason")
        found = judged.where(F.col("cell").isNotNull()).select(*RECORD_KEY, "cell")
    else:
        records = inputs.records(spark, folder)
        bad = quarantined_records(records)
        found = flagged_cells(records, matcher)
    bad.write.parquet(f"{root}/quarantine")
    table = ServingTable(spark, f"{root}/serving", ["cell"], COUNTS_SCHEMA)
    table.upsert(C.cell_counts(found), BACKFILL_VERSION)
    return table.read()


def migrated_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Convert the legacy float table into ``(cell INT, count BIGINT)``; invalid rows go to a reject table."""
    root = root or new_job_dir(spark, "migrate")
    stored = _stored(spark, folder)
    invalid_rows(stored).write.parquet(f"{root}/rejects")
    table = ServingTable(spark, f"{root}/serving", ["cell"], COUNTS_SCHEMA)
    table.seed(valid_counts(stored))
    return table.read()


def ensure_table(spark: SparkSession, namespace: str, table: str, location: str) -> DataFrame:
    """Create the serving namespace and table ``(cell FLOAT, count FLOAT)`` when absent.

    Existing tables and their rows are left untouched; running it again changes nothing.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}/{namespace}.db'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {namespace}.{table} (cell FLOAT, count FLOAT) "
        f"USING parquet LOCATION '{location}/{namespace}.db/{table}'"
    )
    return spark.table(f"{namespace}.{table}")


def ensured_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Set up the serving table over an existing one (the legacy rows), twice, and return its rows."""
    root = new_job_dir(spark, "serving-setup")
    namespace, table = "hotspots", f"cell_counts_{uuid.uuid4().hex[:8]}"
    existing = f"{root}/{namespace}.db/{table}"
    _stored(spark, folder).write.parquet(existing)
    ensure_table(spark, namespace, table, root)
    return ensure_table(spark, namespace, table, root)


def stored_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Map markers from the stored counts: centre, share of the total, area and drawn size."""
    return C.markers(valid_counts(_stored(spark, folder)))


def imprecise_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid stored counts above 2^24, with the gap between storable float values at that size."""
    valid = valid_counts(_stored(spark, folder)).where(F.col("count") > FLOAT_EXACT_LIMIT)
    return valid.select("cell", "count", float_spacing(F.col("count")).alias("spacing"))


def serving_count_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose recomputed count differs from the stored one: old, new and the change."""
    old = valid_counts(_stored(spark, folder)).withColumnRenamed("count", "old")
    new = hotspot_counts(spark, folder).withColumnRenamed("count", "new")
    both = old.join(new, "cell", "full_outer")
    delta = F.coalesce("new", F.lit(0)) - F.coalesce("old", F.lit(0))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("cell", "old", "new", delta.alias("delta"))


def resumed_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counts plus the flagged records not yet counted, per cell (the batch form of a resume)."""
    old = valid_counts(_stored(spark, folder)).withColumnRenamed("count", "old")
    new = hotspot_counts(spark, folder).withColumnRenamed("count", "new")
    return old.join(new, "cell", "full_outer").select(
        "cell", (F.coalesce("old", F.lit(0)) + F.coalesce("new", F.lit(0))).alias("count")
    )


BACKFILL_COUNTS_SQL = "WITH" + FLAGGED_CTE + """
SELECT cell, count(*) AS count FROM flagged GROUP BY cell
"""

MIGRATED_COUNTS_SQL = "WITH" + STORED_CTE + """
SELECT cell, count FROM stored
"""

ENSURED_SERVING_TABLE_SQL = """
SELECT cell, count FROM stored_counts
"""

STORED_MARKERS_SQL = "WITH" + STORED_CTE + """
SELECT cell, count,
       CAST(CASE WHEN cell = 10000 THEN 17 ELSE (cell % 100) * 34 + 17 END AS DOUBLE) AS x,
       CAST(CASE WHEN cell = 10000 THEN 2412 ELSE (cell // 100) * 24 + 12 END AS DOUBLE) AS y,
       count / t.total AS share, count / t.total * 2000 AS area, count / t.total * 2000 * 40 AS marker_size
FROM stored, (SELECT CAST(sum(count) AS DOUBLE) AS total FROM stored) t
"""

IMPRECISE_STORED_COUNTS_SQL = "WITH" + STORED_CTE + """
SELECT cell, count, CAST(pow(2, floor(log2(count)) - 23) AS BIGINT) AS spacing FROM stored WHERE count > 16777216
"""

_RECOMPUTED = FLAGGED_CTE + "," + STORED_CTE + """,
recomputed AS (SELECT cell, count(*) AS count FROM flagged GROUP BY cell)"""

SERVING_COUNT_CHANGES_SQL = "WITH" + _RECOMPUTED + """
SELECT coalesce(s.cell, r.cell) AS cell, s.count AS old, r.count AS new,
       coalesce(r.count, 0) - coalesce(s.count, 0) AS delta
FROM stored s FULL OUTER JOIN recomputed r ON s.cell = r.cell
WHERE s.count IS DISTINCT FROM r.count
"""

RESUMED_COUNTS_BATCH_SQL = "WITH" + _RECOMPUTED + """
SELECT coalesce(s.cell, r.cell) AS cell, coalesce(s.count, 0) + coalesce(r.count, 0) AS count
FROM stored s FULL OUTER JOIN recomputed r ON s.cell = r.cell
"""
