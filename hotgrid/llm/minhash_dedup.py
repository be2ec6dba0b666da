"""Near-duplicates by the Jaccard similarity of shingle sets, found with HyperMinHash sketches.

A sketch has ``BANDS * ROWS`` buckets. Each holds the least hash of the set's
shingles, compressed to its number of leading zeros and the first bits after
them. Every bucket has a hash function of its own, so short texts fill all of
them. Sets whose sketches agree in a whole band share a list; at a similarity of
0.8 a pair fails to meet in any list about once in twenty million.

Within a list similarity is estimated from the equal buckets, less those that
agree by chance because of the compression; pairs well below the limit are
dropped, and links are confirmed on the full sets. Not all pairs of a list are
tried. First each set is tried with the first of a list it is in, which joins
most copies into parts. Then estimates across the remaining parts connect them
into clusters, and a cluster's sets meet once, where all but the largest part look
for partners outside their own. So thousands of near copies cost a few
comparisons each, and no link between parts is lost.

Equal sets are one node, named by the set's digest; a component is named by its
smallest document id. Rows may repeat ids; an id that is null only names a
component without any other. A text without words, or null, has an empty set and is linked
with nothing. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.tables import read_columns
from hotgrid.operators.components import connected_groups
from hotgrid.sources.storage import saved

BANDS, ROWS = 32, 4
BUCKETS = BANDS * ROWS
MANTISSA_BITS = 10
# How far an estimate may lie below the limit: five standard deviations at 0.8.
MARGIN = 0.18
# Sketches of a list and shingles of a cluster that are compared in one go; larger ones are cut.
LIST_BLOCK = 2048
CLUSTER_BLOCK = 250_000
HELD_WORDS = 500_000

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_draw = np.random.default_rng(7)
FACTORS = _draw.integers(1 << 31, 1 << 32, BUCKETS, dtype=np.uint32) | np.uint32(1)
MASKS = _draw.integers(0, 1 << 32, BUCKETS, dtype=np.uint32)
STIR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """The 64-bit hash of each word, computed once and kept for ``HELD_WORDS`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def stirred(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * STIR
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``words`` words; a shorter text is one shingle."""
    tokens = text.encode("utf-8", "surrogatepass").translate(LOWER).split() if text else []
    if not tokens:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    width = min(words, len(each))
    joined = each[: len(each) - width + 1]
    for k in range(1, width):
        joined = stirred(joined) + each[k : len(each) - width + 1 + k]
    return np.unique(stirred(joined))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bucket the least hash, as leading zeros and the first bits after them."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BUCKETS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 1024):
        hashed = (short[start : start + 1024, None] ^ MASKS) * FACTORS
        np.minimum(least, (hashed ^ (hashed >> np.uint32(15))).min(axis=0), out=least)
    fraction, exponent = np.frexp(np.maximum(least, 1).astype(np.float64))
    return ((32 - exponent) << MANTISSA_BITS | ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)).astype(np.uint16)


def estimate(equal: np.ndarray, size: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal buckets, corrected for those equal by chance.

    Two unrelated sets fall on the same compressed value with a probability that depends on their sizes only.
    """
    chance = size * sizes / (size + sizes) ** 2 / (2 * np.log(2) * (1 << MANTISSA_BITS))
    return (equal / BUCKETS - chance) / (1 - chance)


def sketches(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``(_id, _set, _size, _sketch)`` per row; ``_set`` is a digest of the shingle set, null if it is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), words, hashes) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["_id", "_set", "_size", "_sketch"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"_id {id_type}, _set binary, _size bigint, _sketch binary")


def full_sets(docs: DataFrame, wanted: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``(_node, _shingles)`` of the sets in ``wanted (_node, _set, _id)``, read again from a document that has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), words, hashes) for text in batch.column(0)]
            digests = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([digests, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["_set", "_shingles"])

    named = wanted.select(F.col("_id").alias("_wanted")).distinct()
    texts = docs.join(named, docs[id_col].eqNullSafe(named["_wanted"]), "left_semi").select(text_col)
    found = texts.mapInArrow(run, "_set binary, _shingles array<bigint>").join(wanted.select("_node", "_set"), "_set")
    return found.select("_node", "_shingles").dropDuplicates(["_node"])


def band_lists(sets: DataFrame) -> DataFrame:
    """``(_list, _node)``: the lists that hold two sets or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, BANDS)
            with_place = stirred(bands) + np.arange(1, BANDS + 1, dtype=np.uint64) * STIR
            rows = np.repeat(np.arange(len(bands)), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(with_place.ravel().view(np.int64)), batch.column(0).take(pa.array(rows))], ["_list", "_node"])

    rows = sets.select("_node", "_sketch").mapInArrow(run, "_list bigint, _node bigint")
    shared = rows.groupBy("_list").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_list")
    return rows.join(shared.hint("merge"), "_list", "left_semi")


def spanning_pairs(
    seeks: np.ndarray, part: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Pairs of rows that connect all parts which any pair of a seeker and another row connects.

    ``alike(seeker, others)`` tells which others are similar; rows of parts already connected aren't asked again.
    """
    joined, others = np.unique(part, return_inverse=True)[1], np.flatnonzero(~seeks)
    for seeker in np.flatnonzero(seeks):
        rest = others[joined[others] != joined[seeker]]
        found = rest[alike(seeker, rest)] if len(rest) else rest
        if len(found):
            parts, at = np.unique(joined[found], return_index=True)
            yield from ((seeker, other) for other in found[at])
            joined[np.isin(joined, parts)] = joined[seeker]


def sought(
    rows: DataFrame, group: str, block: int, details: DataFrame, compare: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]
) -> DataFrame:
    """``(src, dst)``: pairs that connect the parts of each ``group`` wherever rows that seek find a similar one.

    ``rows`` has ``_node, _part, _seeks, _weight``; ``details`` has by ``_node`` what ``compare`` needs and is only sent
    where it is compared. Groups heavier than ``block`` are cut into cells: each row is sought in its own column, and
    seekers go through all columns of their row.
    """
    seeking = F.sum(F.when(F.col("_seeks"), F.col("_weight")).otherwise(0))
    sizes = rows.groupBy(group).agg(F.sum("_weight").alias("_all"), seeking.alias("_seeking"))
    sizes = saved(sizes.select(group, F.ceil(F.col("_seeking") / block).alias("_i"), F.ceil(F.col("_all") / block).alias("_j"), "_all", "_seeking"), "group-sizes")
    total = sizes.select(F.sum(F.col("_all") * F.col("_i") + F.col("_seeking") * F.col("_j"))).first()[0] or 0
    placed = rows.join(sizes.where("_j > 1").select(group, "_i", "_j"), group, "left").withColumns({"_i": F.coalesce("_i", F.lit(1)), "_j": F.coalesce("_j", F.lit(1))})
    own, first = F.xxhash64("_node"), F.lit(0).cast("bigint")
    found = F.transform(F.sequence(first, F.col("_i") - 1), lambda i: F.struct(i.alias("i"), F.pmod(own, "_j").alias("j"), F.lit(False).alias("seeks")))
    seeks = F.transform(F.sequence(first, F.col("_j") - 1), lambda j: F.struct(F.pmod(own, "_i").alias("i"), j.alias("j"), F.lit(True).alias("seeks")))
    at = F.explode(F.when(F.col("_seeks"), F.concat(found, seeks)).otherwise(found)).alias("_at")
    cells = placed.select("_node", "_part", group, at).select("_node", "_part", F.xxhash64(group, "_at.i", "_at.j").alias("_cell"), "_at.seeks")
    cells = cells.join(details, "_node")

    def search(table: pa.Table) -> pa.Table:
        cell = table["_cell"].to_numpy()
        order = np.argsort(cell, kind="stable")
        bounds = np.flatnonzero(np.diff(cell[order])) + 1
        src, dst = [], []
        for rows in np.split(order, bounds):
            one = table.take(pa.array(rows))
            nodes = one["_node"].to_numpy()
            for a, b in spanning_pairs(one["seeks"].to_numpy(), one["_part"].to_numpy(), compare(one)):
                src.append(nodes[a])
                dst.append(nodes[b])
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    tasks = max(int(total) // (4 * block), 4 * rows.sparkSession.sparkContext.defaultParallelism)
    return cells.groupBy(F.pmod("_cell", F.lit(tasks)).alias("_task")).applyInArrow(search, "src bigint, dst bigint")


def by_estimate(limit: float) -> Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]:
    """Compares sketches: similar are sets whose estimate isn't clearly below ``limit``."""

    def compare(rows: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        size = rows["_size"].to_numpy().astype(np.float64)
        buckets = np.frombuffer(b"".join(rows["_sketch"].to_pylist()), np.uint16).reshape(-1, BUCKETS)

        def alike(seeker: int, others: np.ndarray) -> np.ndarray:
            return estimate((buckets[others] == buckets[seeker]).sum(axis=1), size[seeker], size[others]) >= limit - MARGIN

        return alike

    return compare


def by_shingles(percent: int) -> Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]:
    """Compares full sets: similar are those with ``percent`` hundredths of their union in common."""

    def compare(rows: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = rows["_shingles"].combine_chunks()
        starts, size = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py(), sets.value_lengths().to_numpy()
        known, ids = np.unique(sets.flatten().to_numpy(), return_inverse=True)

        def alike(seeker: int, others: np.ndarray) -> np.ndarray:
            mark = np.zeros(len(known), bool)
            mark[ids[starts[seeker] : starts[seeker] + size[seeker]]] = True
            shared = np.add.reduceat(mark[ids], starts, dtype=np.int64)[others]
            return 100 * shared >= percent * (size[seeker] + size[others] - shared)

        return alike

    return compare


def groups_of(links: DataFrame) -> DataFrame:
    """``(_node, _group)`` for the sets that ``links (src, dst)`` connect."""
    both = links.unionAll(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return connected_groups(both.select(F.col("src").alias("node")), both).toDF("_node", "_group")


def outside_largest(rows: DataFrame, group: str) -> DataFrame:
    """Rows of groups with several parts, with ``_seeks`` for those that aren't in the largest part."""
    parts = rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    largest = parts.groupBy(group).agg(F.max_by("_part", F.struct("_n", "_part")).alias("_largest"), F.count(F.lit(1)).alias("_parts")).where("_parts > 1")
    return rows.join(largest, group).withColumn("_seeks", F.col("_part") != F.col("_largest")).drop("_largest", "_parts")


def component_ids(docs: DataFrame, words: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets have ``percent`` hundredths of their union in common, or more.
    """
    rows = saved(sketches(docs, words, id_col, text_col), "sketches")
    sets = rows.where(F.col("_set").isNotNull()).groupBy("_set").agg(F.min("_id").alias("_id"), F.first("_size").alias("_size"), F.first("_sketch").alias("_sketch"))
    sets = saved(sets.withColumn("_node", F.monotonically_increasing_id()), "shingle-sets")
    sizes = sets.select("_node", F.col("_size").alias("_weight"))
    lists = saved(band_lists(sets), "band-lists")

    def met(rows: DataFrame, group: str) -> DataFrame:
        """Links between the full sets of each group."""
        wanted = sets.select("_node", "_set", "_id").join(rows.select("_node").distinct(), "_node")
        full = saved(full_sets(docs, wanted, words, id_col, text_col), "full-sets")
        return sought(rows.join(sizes, "_node"), group, CLUSTER_BLOCK, full, by_shingles(percent))

    # Each set with the first of a list it shares.
    first = lists.groupBy("_list").agg(F.min("_node").alias("_first"))
    tried = saved(lists.join(first, "_list").where("_node != _first").groupBy("_node").agg(F.mode("_first").alias("_first")), "first-pairs")
    firsts = tried.select(F.col("_first").alias("_node"), "_first", F.lit(True).alias("_seeks")).distinct()
    stars = tried.withColumn("_seeks", F.lit(False)).unionByName(firsts).withColumn("_part", F.col("_node"))
    links = saved(met(stars, "_first"), "set-links")
    parts = saved(groups_of(links), "set-parts")

    # Estimates across parts give clusters, in which the full sets meet.
    part = F.coalesce("_group", "_node").alias("_part")
    listed = lists.join(parts, "_node", "left").select("_list", "_node", part)
    likely = saved(outside_largest(listed, "_list").withColumn("_weight", F.lit(1)), "mixed-lists")
    likely = saved(sought(likely, "_list", LIST_BLOCK, sets.select("_node", "_size", "_sketch"), by_estimate(percent / 100)).distinct(), "likely-links")
    clusters = groups_of(links.unionByName(likely)).withColumnRenamed("_group", "_cluster")
    mixed = saved(outside_largest(clusters.join(parts, "_node", "left").select("_cluster", "_node", part), "_cluster"), "clusters")
    groups = groups_of(links.unionByName(saved(met(mixed, "_cluster"), "set-links")))

    named = sets.select("_set", "_node", "_id").join(groups, "_node", "left").withColumn("_group", F.coalesce("_group", "_node"))
    smallest = saved(named.groupBy("_group").agg(F.min("_id").alias("component_id")), "component-names")
    labels = named.join(smallest, "_group").select("_set", "component_id")
    found = rows.join(labels, "_set", "left").withColumn("component_id", F.when(F.col("_set").isNull(), F.col("_id")).otherwise(F.col("component_id")))
    return found.select(F.col("_id").alias(id_col), F.col("_size").alias("n_shingles"), "component_id", F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"))


def word_pair_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of ``documents`` whose sets of word pairs are 80% alike or more."""
    return component_ids(read_columns(spark, folder, "documents", "doc_id", "text"), words=2, percent=80)
