"""Near-duplicates by SimHash fingerprints searched through vantage-point trees.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_bits``, and a component is a set of documents connected by links.

The fingerprint is cut into bands. Two fingerprints within ``max_bits`` of
each other are close in at least one band: at distance 0, or at 1 in as many
bands as it takes for every spread of ``max_bits`` differing bits over the
bands to be covered. Each band has a vantage-point tree: every level splits
the fingerprints by the Hamming distance of their band to a vantage point, and
the distances along the path name the leaf, a shard. By the triangle
inequality a partner at band distance r lies within r of a fingerprint's own
distance at every level; a search visits the shards in that range which the
ball around the fingerprint reaches, and all other branches are pruned. Each
fingerprint is stored in one shard per band and sent as a query to the others
that overlap its ball, so no pair across a boundary is missed. Candidates are
compared on all 64 bits.

Equal fingerprints are searched once. A shard that more than ``SHARD_BLOCK``
fingerprints reach gets trees of its own over the other bits, so shards multiply
with the corpus and stay small. One that is still crowded, as many near copies
make it, is cut into blocks that are compared pairwise in separate tasks. Within a task links are reduced to a spanning set before they are returned, so
a cluster of n near copies gives fewer than n rows per task, not n squared.

Null and blank texts have the fingerprint zero and are linked like any other.
Links join fingerprints, not ids, so rows that repeat an id stay apart unless
their texts are close; an id that is null can't name a component unless the
whole component has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.tables import read_columns, without_copies
from hotgrid.operators.components import connected_groups
from hotgrid.sources.storage import saved

HASH_SEED = 42
BANDS = 4
TREE_LEVELS = 12
# Fingerprints of a shard compared in one task; larger shards are divided, then cut.
SHARD_BLOCK = 4096
# Rows that a task gathers before it searches for links.
TASK_ROWS = 200_000

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# For each byte value the eight bits it sets, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int) -> int:
    """SimHash over the shingles of ``words`` words, repeats included; 0 for a text without words."""
    tokens = text.encode("utf-8", "surrogatepass").translate(LOWER).split() if text else []
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = [0, *ends[:-words].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist())], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(octets[:, k], minlength=256) @ BITS for k in range(8)])
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, _fingerprint)`` per row, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "_fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, _fingerprint bigint").withColumnRenamed("id", id_col)


class BandTree:
    """The vantage-point tree of one band, as a table from band value to shard.

    ``radius`` is the distance within which partners are sought in this band.
    """

    def __init__(self, shift: int, width: int, radius: int, levels: int):
        values = np.arange(1 << width, dtype=np.uint64)
        path = np.zeros(1 << width, np.int64)
        for point in np.random.default_rng(shift).integers(0, 1 << width, levels, dtype=np.uint64):
            path = path * (width + 1) + np.bitwise_count(values ^ point)
        self.shard = np.unique(path, return_inverse=True)[1].astype(np.int32)
        self.width, self.shift, self.mask = width, np.uint64(shift), np.uint64((1 << width) - 1)
        self.flips = [np.uint64(1 << k) for k in range(width)] if radius else []

    def visits(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, shard, home)``: the shard each fingerprint lies in and those its search overlaps."""
        band = (prints >> self.shift) & self.mask
        home = self.shard[band]
        rows, shards, own = [np.arange(len(prints))], [home], [np.ones(len(prints), bool)]
        for flip in self.flips:
            near = self.shard[band ^ flip]
            other = np.flatnonzero(near != home)
            rows.append(other)
            shards.append(near[other])
            own.append(np.zeros(len(other), bool))
        return np.concatenate(rows), np.concatenate(shards), np.concatenate(own)

    def other_bits(self, prints: np.ndarray) -> np.ndarray:
        """The fingerprints without this band."""
        below = prints & ((np.uint64(1) << self.shift) - np.uint64(1))
        return (prints >> (self.shift + np.uint64(self.width))) << self.shift | below


def band_trees(max_bits: int, bands: int = BANDS, bits: int = 64, levels: int = TREE_LEVELS) -> list[BandTree]:
    """Trees over numbers of ``bits`` bits whose radii cover every pair within ``max_bits``.

    The radii r of the bands add up, as r + 1, to at least ``max_bits + 1``;
    otherwise a pair could exceed every band's radius and still be close.
    """
    bands = max(bands, (max_bits + 2) // 2)
    edges = [bits * k // bands for k in range(bands + 1)]
    return [
        BandTree(low, high - low, int(k < max_bits + 1 - bands), levels)
        for k, (low, high) in enumerate(zip(edges, edges[1:]))
    ]


def spanning_links(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links connect it to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        label = label[label]
        if np.array_equal(before, label):
            return label


def links_within(shard: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links among rows of the same shard, at least one of each pair being at home there.

    Rows must be ordered by shard, those at home first.
    """
    n = len(shard)
    label = np.arange(n)
    starts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
    end = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    active, step, found, held = np.flatnonzero(home), 1, [(label[:0], label[:0])], 0
    while True:
        active = active[active + step < end[active]]
        if len(active) == 0 or held > 1_000_000:
            left, right = (np.concatenate(x) for x in zip(*found))
            label = spanning_links(np.concatenate([left, np.arange(n)]), np.concatenate([right, label]), n)
            found, held = [(label[:0], label[:0])], 0
            if len(active) == 0:
                linked = np.flatnonzero(label != np.arange(n))
                return linked, label[linked]
        close = active[np.bitwise_count(prints[active] ^ prints[active + step]) <= max_bits]
        found.append((close, close + step))
        held += len(close)
        step += 1


def divided(placed: DataFrame, max_bits: int, bands: int) -> DataFrame:
    """``placed`` with its ``crowded`` shards divided by trees over the bits outside their band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = band_trees(max_bits, bands)
        below = [band_trees(max_bits, bands, 64 - tree.width) for tree in trees]
        for batch in batches:
            shard, home, crowded = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "home", "crowded"))
            values = batch.column("_fingerprint").to_numpy().view(np.uint64)
            yield shard_rows(shard[~crowded], home[~crowded], values[~crowded])
            for band, tree in enumerate(trees):
                at = np.flatnonzero(crowded & (shard % len(trees) == band))
                for k, part in enumerate(below[band]):
                    rows, leaves, own = part.visits(tree.other_bits(values[at]))
                    rows = at[rows]
                    yield shard_rows((shard[rows] + 1 << 32) + leaves.astype(np.int64) * len(below[band]) + k, own & home[rows], values[rows])

    return placed.select("shard", "home", "_fingerprint", "crowded").mapInArrow(run, SHARD_ROW)


SHARD_ROW = "shard bigint, home boolean, _fingerprint bigint"


def shard_rows(shard: np.ndarray, home: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(shard, pa.int64()), pa.array(home, pa.bool_()), pa.array(prints.view(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["shard", "home", "_fingerprint"])


def shard_sizes(placed: DataFrame) -> DataFrame:
    """``_rows`` of each shard and the ``_blocks`` they make."""
    sizes = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("_rows"))
    return saved(sizes.withColumn("_blocks", F.ceil(F.col("_rows") / SHARD_BLOCK).cast("int")), "shard-sizes")


def near_links(prints: DataFrame, max_bits: int, bands: int = BANDS) -> DataFrame:
    """``(src, dst)`` fingerprints of a spanning set of links among the rows of ``prints``, which has distinct ``_fingerprint`` values."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = band_trees(max_bits, bands)
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for band, tree in enumerate(trees):
                rows, shards, home = tree.visits(values)
                yield shard_rows(shards.astype(np.int64) * len(trees) + band, home, values[rows])

    def search(table: pa.Table) -> pa.Table:
        shard, home = table["cell"].to_numpy(), table["home"].to_numpy(zero_copy_only=False)
        order = np.lexsort((~home, shard))
        values = table["_fingerprint"].to_numpy().view(np.uint64)[order]
        a, b = links_within(shard[order], values, home[order], max_bits)
        return pa.table({"src": values[a].view(np.int64), "dst": values[b].view(np.int64)})

    placed = saved(prints.select("_fingerprint").mapInArrow(place, SHARD_ROW), "fingerprint-shards")
    sizes = shard_sizes(placed)
    crowded = sizes.where("_blocks > 1").select("shard", F.lit(True).alias("crowded"))
    if not crowded.isEmpty():
        marked = placed.join(crowded, "shard", "left").fillna(False, ["crowded"])
        placed = saved(divided(marked, max_bits, bands), "divided-shards")
        sizes = shard_sizes(placed)
    cut = placed.join(sizes.where("_blocks > 1").select("shard", "_blocks"), "shard", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    # In a shard of several blocks a row is sought in its own block by the rows of all blocks.
    own, blocks = F.pmod(F.xxhash64("_fingerprint"), "_blocks"), F.sequence(F.lit(0), F.col("_blocks") - 1)
    target = F.transform(blocks, lambda k: F.struct(own.alias("i"), k.cast("bigint").alias("j"), F.col("home").alias("home")))
    probe = F.transform(blocks, lambda k: F.struct(k.cast("bigint").alias("i"), own.alias("j"), F.lit(False).alias("home")))
    roles = F.when(F.col("_blocks") == 1, target).when(F.col("home"), F.concat(target, probe)).otherwise(probe)
    cells = cut.select("_fingerprint", "shard", F.explode(roles).alias("_at")).select(
        "_fingerprint", F.xxhash64("shard", "_at.i", "_at.j").alias("cell"), F.col("_at.home").alias("home")
    )
    # A row of a shard in several blocks is sent to each of them, as target and as query.
    sent = sizes.select(F.sum(F.when(F.col("_blocks") > 1, 2 * F.col("_rows") * F.col("_blocks")).otherwise(F.col("_rows")))).first()[0] or 0
    tasks = max(1, sent // TASK_ROWS, prints.sparkSession.sparkContext.defaultParallelism)
    return cells.groupBy(F.pmod("cell", F.lit(tasks)).alias("task")).applyInArrow(search, "src bigint, dst bigint")


def near_duplicates(
    docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text", bands: int = BANDS
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id connected to it."""
    prints = saved(fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = saved(prints.groupBy("_fingerprint").agg(F.min(id_col).alias("_least")), "distinct-fingerprints")
    links = saved(near_links(distinct, max_bits, bands).where("src != dst"), "fingerprint-links")
    both = links.unionAll(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    groups = connected_groups(both.select(F.col("src").alias("node")), both).withColumnRenamed("node", "_fingerprint")
    linked = distinct.join(groups, "_fingerprint")
    named = linked.join(linked.groupBy("group").agg(F.min("_least").alias("_name")), "group").select("_fingerprint", "_name")
    labels = distinct.join(named, "_fingerprint", "left").select("_fingerprint", F.coalesce("_name", "_least").alias("component_id"))
    return prints.join(labels, "_fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("_fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each component, the one with the smallest id, all columns kept."""
    row = F.xxhash64(docs[id_col], docs[text_col])
    # Rows that share an id are nodes of their own; those without an id come last.
    key = F.struct(docs[id_col].isNull().alias("unnamed"), docs[id_col].alias("id"), row.alias("row"))
    found = near_duplicates(docs.select(key.alias("_key"), docs[text_col].alias("_text")), words, max_bits, "_key", "_text")
    decided = found.select(F.col("_key.id").alias("_id"), F.col("_key.row").alias("_row"), (F.col("_key") == F.col("component_id")).alias("_stays"))
    return without_copies(docs, decided, id_col, row)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of ``documents``: shingles of four words, up to four differing bits."""
    return near_duplicates(read_columns(spark, folder, "documents", "doc_id", "text"), words=4, max_bits=4)
