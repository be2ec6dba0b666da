"""From landed records to parsed, flagged and binned messages.

Every helper here reads the landed table once, projects to the columns the
caller needs and removes repeated landings last, on the narrowest rows, so
the shuffle on the record key never carries more than it must. Repeated
landings are identical in every column, so deduplicating late gives the same
rows as deduplicating first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID, GridSpec
from hotgrid.operators.matching import InlineMatcher, IndexedMatcher
from hotgrid.operators.messages import RECORD_KEY, classify_messages, distinct_records, parse_messages

Matcher = InlineMatcher | IndexedMatcher


def parsed_rows(records: DataFrame, keep_commas: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parsable landed rows (repeats kept): key, ``carry`` columns, ``x, y, text``."""
    decoded = records.select(*RECORD_KEY, *carry, F.col("payload").cast("string").alias("value"))
    return parse_messages(decoded, keep_commas=keep_commas).drop("value")


def flagged_rows(records: DataFrame, matcher: Matcher, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parsable landed rows whose text contains a watch-list phrase (repeats kept)."""
    return matcher.keep_flagged(parsed_rows(records, carry=carry), RECORD_KEY)


def binned(df: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    return grid.with_cell(df)


def flagged_cells(
    records: DataFrame, matcher: Matcher, grid: GridSpec = DEFAULT_GRID, carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per distinct flagged record: key, ``carry`` columns and ``cell``."""
    rows = binned(flagged_rows(records, matcher, carry), grid)
    return distinct_records(rows.select(*RECORD_KEY, *carry, "cell"))


def parsed_cells(records: DataFrame, grid: GridSpec = DEFAULT_GRID, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct parsable record: key, ``carry`` columns and ``cell``."""
    rows = binned(parsed_rows(records, carry=carry), grid)
    return distinct_records(rows.select(*RECORD_KEY, *carry, "cell"))


def parsed_flags(
    records: DataFrame, matcher: Matcher, grid: GridSpec = DEFAULT_GRID, carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per distinct parsable record: key, ``carry``, ``cell`` and a boolean ``flagged``."""
    rows = binned(parsed_rows(records, carry=carry), grid)
    if isinstance(matcher, InlineMatcher):
        rows = rows.withColumn("flagged", matcher.flag_column("text"))
        return distinct_records(rows.select(*RECORD_KEY, *carry, "cell", "flagged"))
    base = distinct_records(rows.select(*RECORD_KEY, *carry, "cell", "text"))
    hits = matcher.keep_flagged(base, RECORD_KEY).select(*RECORD_KEY).withColumn("flagged", F.lit(True))
    return base.drop("text").join(hits, RECORD_KEY, "left").fillna(False, ["flagged"])


def judged_records(
    records: DataFrame, matcher: Matcher, grid: GridSpec = DEFAULT_GRID, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The records a counter acts on, each once: unparsable ones with their reason, flagged ones with their cell.

    Columns: key, ``carry`` columns, ``reason`` (null for a flagged record),
    ``payload`` (the decoded text of an unparsable record) and ``cell`` (of a
    flagged record). Valid records without a watch-list phrase are dropped
    before repeats are removed.
    """
    decoded = records.select(*RECORD_KEY, *carry, F.col("payload").cast("string").alias("value"))
    if not isinstance(matcher, InlineMatcher):
        judged = classify_messages(decoded)
        bad = judged.where(F.col("reason").isNotNull()).select(*RECORD_KEY, *carry, "reason", F.col("value").alias("payload"), F.lit(None).cast("int").alias("cell"))
        good = judged.where(F.col("reason").isNull()).select(*RECORD_KEY, *carry, "reason", F.lit(None).cast("string").alias("payload"), "x", "y", "text")
        flagged = grid.with_cell(matcher.keep_flagged(good, RECORD_KEY)).select(*RECORD_KEY, *carry, "reason", "payload", "cell")
        # A record with several phrases may come more than once, so repeats always go.
        return bad.unionByName(flagged).dropDuplicates(RECORD_KEY)
    judged = classify_messages(decoded).withColumn("_flagged", F.col("reason").isNull() & matcher.flag_column("text"))
    kept = grid.with_cell(judged.where(F.col("reason").isNotNull() | F.col("_flagged")))
    judged = kept.select(
        *RECORD_KEY,
        *carry,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("payload"),
        F.when(F.col("_flagged"), F.col("cell")).alias("cell"),
    )
    return judged.dropDuplicates(RECORD_KEY)
