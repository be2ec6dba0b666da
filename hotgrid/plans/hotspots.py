"""Hotspot jobs: flag, bin and count messages per map cell, and derive markers and views of the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.grid import DEFAULT_GRID, FINE_GRID, PLAIN_GRID, PLANE_HEIGHT, PLANE_WIDTH, GridSpec
from hotgrid.functions.numbers import is_finite
from hotgrid.operators import cells as C
from hotgrid.operators.flagging import Matcher, flagged_cells, flagged_rows, parsed_cells, parsed_flags, parsed_rows
from hotgrid.operators.messages import RECORD_KEY, distinct_records
from hotgrid.plans import inputs
from hotgrid.sources.storage import ensure_checkpoint_dir
from hotgrid.plans.sql_statements import CELLS_CTE, FINE_CENTRES, FLAGGED_CTE, PARSED_CTE, PLAIN_CENTRES, cells_cte

# Hottest cells listed by the top-cells report.
TOP_CELLS = 10
# A (cell, phrase) pair enters the lift report from this many records.
LIFT_MIN_HITS = 3


# ------------------------------------------------------------------ phrases
def watch_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct phrases of the watch list, each with the smallest id carrying it."""
    return (
        inputs.phrases(spark, folder)
        .where(F.col("phrase").isNotNull())
        .groupBy("phrase")
        .agg(F.min("phrase_id").alias("first_id"))
    )


def flagged_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per parsable record whose text contains a watch-list phrase."""
    rows = flagged_rows(inputs.records(spark, folder), inputs.matcher(spark, folder))
    return distinct_records(rows.select(*RECORD_KEY, "x", "y", "text"))


def _phrase_hits(records: DataFrame, matcher: Matcher, *columns: str) -> DataFrame:
    """``columns`` of each distinct record and watch-list row whose phrase occurs in its text.

    Texts are matched where they are read; repeated landings go afterwards, on
    rows of record key and phrase.
    """
    rows = DEFAULT_GRID.with_cell(parsed_rows(records)) if "cell" in columns else parsed_rows(records)
    found = matcher.matches(rows, RECORD_KEY).select(*RECORD_KEY, *columns)
    return found.dropDuplicates([*RECORD_KEY, "phrase_id"])


def phrase_matches(spark: SparkSession, folder: str) -> DataFrame:
    """One row per flagged record and watch-list row whose phrase occurs in its text."""
    return _phrase_hits(inputs.records(spark, folder), inputs.matcher(spark, folder), "phrase_id", "phrase")


# ------------------------------------------------------------------- cells
def _assigned(spark: SparkSession, folder: str, grid: GridSpec) -> DataFrame:
    return parsed_cells(inputs.records(spark, folder), grid)


def assigned_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsable record in its nearest cell of the default grid (with the extra cell 10000)."""
    return _assigned(spark, folder, DEFAULT_GRID)


def assigned_cells_plain_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsable record in its nearest cell of the plain 100 x 100 grid."""
    return _assigned(spark, folder, PLAIN_GRID)


def assigned_cells_fine_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsable record in its nearest cell of the 34.8 x 24.7 grid covering the plane."""
    return _assigned(spark, folder, FINE_GRID)


# ------------------------------------------------------------------ counts
def hotspot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(cell, count)``: distinct flagged records per cell; cells without hits are absent."""
    found = flagged_cells(inputs.records(spark, folder), inputs.matcher(spark, folder))
    return C.cell_counts(found)


def _settled_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cell counts written once with ``checkpoint()``, for jobs that read them twice.

    At most one row per grid cell, so the copy is small whatever the input;
    it keeps the flagging pipeline from running once per reader.
    """
    ensure_checkpoint_dir(spark)
    return hotspot_counts(spark, folder).checkpoint(eager=True)


def flagged_total(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of distinct flagged records."""
    found = flagged_cells(inputs.records(spark, folder), inputs.matcher(spark, folder))
    return found.agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def all_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(cell, count)``: distinct parsable records per cell, flagged or not."""
    return C.cell_counts(parsed_cells(inputs.records(spark, folder)))


def message_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Map markers straight from the landed topic: per-cell counts, centres, shares and sizes."""
    return C.markers(_settled_counts(spark, folder))


def cell_flag_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell: parsable records, flagged records and the flagged share."""
    flags = parsed_flags(inputs.records(spark, folder), inputs.matcher(spark, folder))
    per_cell = flags.groupBy("cell").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("flagged"), F.lit(1))).alias("flagged"),
    )
    return per_cell.select(
        "cell", "messages", "flagged", (F.col("flagged") / F.col("messages")).alias("rate")
    )


def top_hotspot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cells with the most flagged records, ranked, with their share."""
    counts = _settled_counts(spark, folder)
    return C.top_cells(counts, TOP_CELLS, C.total_of(counts))


def coarse_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged counts rolled up into 10 x 10 blocks of cells; the extra cell is block 100."""
    return C.coarse_counts(hotspot_counts(spark, folder))


def neighbourhood_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each hit cell's count and the sum of the counts of its neighbours, itself included."""
    return C.neighbourhood_sums(_settled_counts(spark, folder))


def offmap_flagged_points(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged records off the plane or beyond the grid, which the counter snaps to edge cells."""
    flagged = flagged_rows(inputs.records(spark, folder), inputs.matcher(spark, folder))
    x, y = F.col("x"), F.col("y")
    finite = is_finite(x) & is_finite(y)
    off_plane = ~finite | (x < 0) | (x > PLANE_WIDTH) | (y < 0) | (y > PLANE_HEIGHT)
    grid_w = float(DEFAULT_GRID.step_x * DEFAULT_GRID.columns)
    grid_h = float(DEFAULT_GRID.step_y * DEFAULT_GRID.rows)
    where = F.when(off_plane, F.lit("off_plane")).when((x > grid_w) | (y > grid_h), F.lit("beyond_grid"))
    off = flagged.select(*RECORD_KEY, "x", "y", where.alias("where")).where(F.col("where").isNotNull())
    return distinct_records(DEFAULT_GRID.with_cell(off).select(*RECORD_KEY, "x", "y", "cell", "where"))


def cell_phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (cell, phrase_id): distinct records in the cell whose text contains the phrase."""
    hits = _phrase_hits(inputs.records(spark, folder), inputs.matcher(spark, folder), "cell", "phrase_id")
    return hits.groupBy("cell", "phrase_id").agg(F.count(F.lit(1)).alias("hits"))


def phrase_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per watch-list row: distinct parsable records containing its phrase (0 when none)."""
    hits = _phrase_hits(inputs.records(spark, folder), inputs.matcher(spark, folder), "phrase_id")
    per_id = hits.groupBy("phrase_id").agg(F.count(F.lit(1)).alias("hits"))
    listed = inputs.phrases(spark, folder).where(F.col("phrase").isNotNull())
    return listed.join(per_id, "phrase_id", "left").select(
        "phrase_id", "phrase", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
    )


def cell_phrase_lift(spark: SparkSession, folder: str, min_hits: int = LIFT_MIN_HITS) -> DataFrame:
    """Per (cell, phrase_id): how much more often the phrase occurs in the cell than across the map.

    ``hits`` counts the cell's distinct parsable records containing the
    phrase, ``messages`` all of the cell's distinct parsable records;
    ``cell_rate = hits / messages``, ``map_rate`` is the same share over the
    whole map, and ``lift = cell_rate / map_rate``. Pairs with fewer than
    ``min_hits`` records are left out.
    """
    records = inputs.records(spark, folder)
    hits = _phrase_hits(records, inputs.matcher(spark, folder), "cell", "phrase_id")
    # Both tables are read twice, and hold no more than the map's cells times the listed phrases.
    ensure_checkpoint_dir(spark)
    per_pair = hits.groupBy("cell", "phrase_id").agg(F.count(F.lit(1)).alias("hits")).checkpoint(eager=True)
    per_phrase = per_pair.groupBy("phrase_id").agg(F.sum("hits").alias("_phrase_hits"))
    messages = C.cell_counts(parsed_cells(records)).withColumnRenamed("count", "messages").checkpoint(eager=True)
    total = C.total_of(messages, "messages")
    joined = per_pair.where(F.col("hits") >= min_hits).join(messages, "cell").join(per_phrase, "phrase_id")
    cell_rate = F.col("hits") / F.col("messages")
    map_rate = F.col("_phrase_hits") / total
    return joined.select(
        "cell",
        "phrase_id",
        "hits",
        "messages",
        cell_rate.alias("cell_rate"),
        map_rate.alias("map_rate"),
        (cell_rate / map_rate).alias("lift"),
    )


def phrase_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of phrase ids a < b: distinct records whose text contains both phrases.

    Pairs are formed inside each record from its own matches (a handful of
    phrases), never across records.
    """
    hits = _phrase_hits(inputs.records(spark, folder), inputs.matcher(spark, folder), "phrase_id")
    ids = hits.groupBy(*RECORD_KEY).agg(F.array_sort(F.collect_set("phrase_id")).alias("ids"))
    pairs = ids.select(
        F.explode(
            F.flatten(
                F.transform(
                    "ids",
                    lambda a, i: F.transform(F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("a"), b.alias("b"))),
                )
            )
        ).alias("pair")
    )
    return pairs.groupBy(F.col("pair.a").alias("phrase_a"), F.col("pair.b").alias("phrase_b")).agg(
        F.count(F.lit(1)).alias("records")
    )


WATCH_PHRASES_SQL = """
SELECT phrase, min(phrase_id) AS first_id FROM watch_phrases WHERE phrase IS NOT NULL GROUP BY phrase
"""

FLAGGED_MESSAGES_SQL = "WITH" + PARSED_CTE + """
SELECT topic_partition, record_offset, x, y, text FROM parsed p
WHERE EXISTS (SELECT 1 FROM watch_phrases w WHERE contains(p.text, w.phrase))
"""

PHRASE_MATCHES_SQL = "WITH" + PARSED_CTE + """
SELECT p.topic_partition, p.record_offset, w.phrase_id, w.phrase
FROM parsed p JOIN watch_phrases w ON contains(p.text, w.phrase)
"""

ASSIGNED_CELLS_SQL = "WITH" + CELLS_CTE + """
SELECT topic_partition, record_offset, cell FROM cells
"""

ASSIGNED_CELLS_PLAIN_GRID_SQL = "WITH" + cells_cte(PLAIN_CENTRES) + """
SELECT topic_partition, record_offset, cell FROM cells
"""

ASSIGNED_CELLS_FINE_GRID_SQL = "WITH" + cells_cte(FINE_CENTRES) + """
SELECT topic_partition, record_offset, cell FROM cells
"""

HOTSPOT_COUNTS_SQL = "WITH" + FLAGGED_CTE + """
SELECT cell, count(*) AS count FROM flagged GROUP BY cell
"""

FLAGGED_TOTAL_SQL = "WITH" + FLAGGED_CTE + """
SELECT count(*) AS total FROM flagged
"""

ALL_MESSAGE_COUNTS_SQL = "WITH" + CELLS_CTE + """
SELECT cell, count(*) AS count FROM cells GROUP BY cell
"""

MESSAGE_MARKERS_SQL = "WITH" + FLAGGED_CTE + """,
counts AS (SELECT cell, count(*) AS count FROM flagged GROUP BY cell),
total AS (SELECT sum(count) AS total FROM counts)
SELECT cell, count,
       CAST(CASE WHEN cell = 10000 THEN 17 ELSE (cell % 100) * 34 + 17 END AS DOUBLE) AS x,
       CAST(CASE WHEN cell = 10000 THEN 2412 ELSE (cell // 100) * 24 + 12 END AS DOUBLE) AS y,
       count / total AS share, count / total * 2000 AS area, count / total * 2000 * 40 AS marker_size
FROM counts, total
"""

CELL_FLAG_RATES_SQL = "WITH" + CELLS_CTE + """,
judged AS (
  SELECT cell, EXISTS (SELECT 1 FROM watch_phrases w WHERE contains(c.text, w.phrase)) AS hit FROM cells c
)
SELECT cell, count(*) AS messages, count(*) FILTER (WHERE hit) AS flagged,
       count(*) FILTER (WHERE hit) / count(*) AS rate
FROM judged GROUP BY cell
"""

TOP_HOTSPOT_CELLS_SQL = "WITH" + FLAGGED_CTE + """,
counts AS (SELECT cell, count(*) AS count FROM flagged GROUP BY cell),
ranked AS (SELECT row_number() OVER (ORDER BY count DESC, cell) AS rank, cell, count FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, cell, count, count / (SELECT sum(count) FROM counts) AS share
FROM ranked WHERE rank <= 10
"""

COARSE_GRID_COUNTS_SQL = "WITH" + FLAGGED_CTE + """,
counts AS (SELECT cell, count(*) AS count FROM flagged GROUP BY cell)
SELECT CAST(CASE WHEN cell = 10000 THEN 100 ELSE 10 * ((cell // 100) // 10) + (cell % 100) // 10 END AS INTEGER) AS block,
       CAST(sum(count) AS BIGINT) AS count, CAST(count(*) AS INTEGER) AS cells
FROM counts GROUP BY 1
"""

NEIGHBOURHOOD_COUNTS_SQL = "WITH" + FLAGGED_CTE + """,
counts AS (SELECT cell, count(*) AS count FROM flagged GROUP BY cell),
placed AS (
  SELECT cell, count,
         CASE WHEN cell = 10000 THEN 17 ELSE (cell % 100) * 34 + 17 END AS cx,
         CASE WHEN cell = 10000 THEN 2412 ELSE (cell // 100) * 24 + 12 END AS cy
  FROM counts
)
SELECT a.cell, a.count, CAST(sum(b.count) AS BIGINT) AS area_count
FROM placed a JOIN placed b ON abs(a.cx - b.cx) <= 34 AND abs(a.cy - b.cy) <= 24
GROUP BY a.cell, a.count
"""

OFFMAP_FLAGGED_POINTS_SQL = "WITH" + FLAGGED_CTE + """
SELECT topic_partition, record_offset, x, y, cell,
  CASE WHEN isnan(x) OR isnan(y) OR isinf(x) OR isinf(y) OR x < 0 OR x > 3480 OR y < 0 OR y > 2470 THEN 'off_plane'
       ELSE 'beyond_grid' END AS "where"
FROM flagged
WHERE isnan(x) OR isnan(y) OR isinf(x) OR isinf(y) OR x < 0 OR x > 3400 OR y < 0 OR y > 2400
"""

CELL_PHRASE_COUNTS_SQL = "WITH" + CELLS_CTE + """
SELECT c.cell, w.phrase_id, count(*) AS hits
FROM cells c JOIN watch_phrases w ON contains(c.text, w.phrase)
GROUP BY c.cell, w.phrase_id
"""

PHRASE_HIT_COUNTS_SQL = "WITH" + PARSED_CTE + """
SELECT w.phrase_id, w.phrase, count(p.record_offset) AS hits
FROM watch_phrases w LEFT JOIN parsed p ON contains(p.text, w.phrase)
WHERE w.phrase IS NOT NULL
GROUP BY w.phrase_id, w.phrase
"""

PHRASE_COOCCURRENCE_SQL = "WITH" + PARSED_CTE + """,
m AS (SELECT p.topic_partition, p.record_offset, w.phrase_id FROM parsed p JOIN watch_phrases w ON contains(p.text, w.phrase))
SELECT a.phrase_id AS phrase_a, b.phrase_id AS phrase_b, count(*) AS records
FROM m a JOIN m b USING (topic_partition, record_offset)
WHERE a.phrase_id < b.phrase_id
GROUP BY 1, 2
"""

PHRASE_HIT_COUNTS_NONZERO_SQL = "WITH" + PARSED_CTE + """
SELECT w.phrase_id, w.phrase, count(*) AS hits
FROM watch_phrases w JOIN parsed p ON contains(p.text, w.phrase)
GROUP BY w.phrase_id, w.phrase
"""

CELL_PHRASE_LIFT_SQL = "WITH" + CELLS_CTE + """,
m AS (SELECT c.cell, w.phrase_id FROM cells c JOIN watch_phrases w ON contains(c.text, w.phrase)),
pair AS (SELECT cell, phrase_id, count(*) AS hits FROM m GROUP BY 1, 2),
phrase AS (SELECT phrase_id, count(*) AS phrase_hits FROM m GROUP BY 1),
msgs AS (SELECT cell, count(*) AS messages FROM cells GROUP BY 1),
total AS (SELECT count(*) AS n FROM cells)
SELECT p.cell, p.phrase_id, p.hits, g.messages, p.hits / g.messages AS cell_rate,
       f.phrase_hits / t.n AS map_rate, (p.hits / g.messages) / (f.phrase_hits / t.n) AS lift
FROM pair p JOIN msgs g USING (cell) JOIN phrase f USING (phrase_id), total t
WHERE p.hits >= 3
"""
