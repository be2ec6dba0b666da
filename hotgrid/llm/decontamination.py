"""Benchmark decontamination by a prefix-filtered set join with exact verification.

A benchmark item is cut into windows of ``window`` consecutive words; an item
with fewer words is one window as long as itself. A document is hit by a
window that it contains whole and in order. Containment must be total, so the
necessary prefix of a window, its words ordered by how few documents have
them, is its rarest word alone: a document without that word can't contain the
window. Document words are joined with these prefix words; the position of the
word in its window then fixes where the window would have to start, starts
before the first word or windows that end past the last are dropped, and the
rest are compared word for word.

The benchmark is the small side. Its index goes to the executors in parts of
at most ``part_words`` words, through which the documents pass one after the
other, so its size has no limit and documents are never shuffled.

Words are lower-cased A-Z; everything in ASCII but letters and digits separates
words. Null and blank texts have no words: such a document is clean, such an
item has no window. Repeated items count as often as they occur, by their id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.tables import read_columns

WINDOW = 13
PART_WORDS = 1_000_000

# Lower-cases A-Z and turns all other ASCII characters that aren't letters or digits into blanks.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split() if text else []


def word_rarity(docs: DataFrame, vocabulary: set[bytes], text_col: str) -> dict[bytes, int]:
    """In how many documents each word of ``vocabulary`` occurs, counted over all documents."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for text in batch.column(0):
                for word in known.value.intersection(words_of(text.as_py())):
                    found[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = docs.select(text_col).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def window_index(items: list[tuple[str, list[bytes]]], rarity: dict[bytes, int], window: int) -> dict[bytes, list]:
    """Prefix word -> ``(position in the window, words of the window, item ids)``."""
    owners: dict[tuple[bytes, ...], list[str]] = defaultdict(list)
    for item, words in items:
        for start in range(max(1, len(words) - window + 1)):
            owners[tuple(words[start : start + window])].append(item)
    index: dict[bytes, list] = defaultdict(list)
    for words, ids in owners.items():
        at = min(range(len(words)), key=lambda k: (rarity.get(words[k], 0), words[k]))
        index[words[at]].append((at, list(words), sorted(set(ids))))
    return dict(index)


def occurrences(words: list[bytes], index: dict[bytes, list]) -> tuple[list[tuple[int, int]], set[str]]:
    """Spans of ``words`` that are windows of the index, and the ids of their items."""
    spans, items = [], set()
    for at in [k for k, word in enumerate(words) if word in index]:
        for offset, window, ids in index[words[at]]:
            start = at - offset
            if start >= 0 and start + len(window) <= len(words) and words[start : start + len(window)] == window:
                spans.append((start, start + len(window)))
                items.update(ids)
    return spans, items


def covered(spans: list[tuple[int, int]]) -> int:
    """Number of positions inside at least one span."""
    total, reached = 0, 0
    for start, end in sorted(spans):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    part_words: int = PART_WORDS,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` words inside a window, and ``items``, the ids whose windows occur."""
    context = docs.sparkSession.sparkContext
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = "id {}, text {}, n_words bigint, spans array<struct<a:int,b:int>>, items array<string>"
    flow = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.expr("cast(array() as array<struct<a:int,b:int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.select(F.sum(F.length("text") / 2)).first()[0] or 0
    parts = int(size // part_words) + 1
    for part in range(parts):
        rows = [(r.item, words_of(r.text)) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()]
        rows = [(item, words) for item, words in rows if words and item is not None]
        rarity = word_rarity(docs, {w for _, words in rows for w in words}, text_col)
        index = context.broadcast(window_index(rows, rarity, window))
        last = part == parts - 1

        def match(batches: Iterator[pa.RecordBatch], index=index, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, all_spans, all_items = [], [], []
                for text, spans, items in zip(batch.column("text"), batch.column("spans"), batch.column("items")):
                    words = words_of(text.as_py())
                    new_spans, new_items = occurrences(words, index.value)
                    counts.append(len(words))
                    all_spans.append([(s["a"], s["b"]) for s in spans.as_py()] + new_spans if len(spans) else new_spans)
                    all_items.append(sorted(new_items.union(items.as_py())))
                if last:
                    kept = [pa.array(map(covered, all_spans), pa.int64()), pa.array(all_items, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), *kept], ["id", "n_words", "n_hit", "items"])
                else:
                    spans = pa.array([[{"a": a, "b": b} for a, b in s] for s in all_spans], batch.schema.field("spans").type)
                    kept = [pa.array(counts, pa.int64()), spans, pa.array(all_items, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text"), *kept], batch.schema.names)

        after = f"id {id_type}, n_words bigint, n_hit bigint, items array<string>" if last else schema.format(id_type, "string")
        flow = flow.mapInArrow(match, after)
    return flow.withColumnRenamed("id", id_col)


def contaminated(overlap: DataFrame) -> DataFrame:
    """Add ``contaminated``: some word is hit, and at least one in twenty."""
    return overlap.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that aren't contaminated by ``benchmark``, all columns kept."""
    # By id and text, so that a row isn't dropped for another that shares its id.
    row = F.xxhash64(docs[id_col], docs[text_col])
    found = contaminated(benchmark_overlap(docs.select(row.alias("_row"), docs[text_col].alias("_text")), benchmark, "_row", "_text"))
    dropped = found.where("contaminated").select("_row").distinct()
    return docs.join(dropped, row == dropped["_row"], "left_anti")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies inside passages of ``benchmark``, with a digest of the items found."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    found = contaminated(benchmark_overlap(docs, read_columns(spark, folder, "benchmark", "item_id", "text")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
