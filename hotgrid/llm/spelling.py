"""Spelling variants: words of a corpus one edit away from a far more frequent word.

Two words are near when one inserted, deleted or replaced character turns one
into the other. They are found in sorted lists by dynamic programming: the
edit matrix of a word is kept as rows of a three-cell band, one row per
character of the listed word; a neighbour in the list shares its first
characters with the word before it and reuses their rows, and as soon as a row
exceeds one edit all words with the same beginning are skipped.

The lists are blocks of a partitioned vocabulary. Of two near words, the
shorter being of length l, either the first l // 2 characters agree or the rest
does, so each word joins one list by its beginning and one by its end, for each
length the shorter word can have. A list of more than ``BLOCK`` words is split
by the same rule within the part that is not yet fixed. That ends, because words
that agree in all but one place are bounded by the alphabet.

Counting reads whole texts and adds up words within each task before the
shuffle. A null text has no words; rows that repeat a document count again. An
empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.sources.storage import saved

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
MIN_LENGTH = 6
MIN_COUNT = 5
# How many times more frequent the usual form of a word must be.
FORM_RATIO = 5
# Words of a list that is searched as it is; larger ones are split.
BLOCK = 256
# Different words that a task adds up before it passes them on.
HELD_WORDS = 200_000
PAIRS_PER_BATCH = 100_000

KEY = ["least", "head", "tail"]


def lower_ascii(word: str) -> str:
    return word.lower() if word.isascii() else word.translate(LOWER)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts, in lower case as far as A to Z go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})
            held.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                for word, n in Counter(WORD.findall(text.as_py() or "")).items():
                    held[lower_ascii(word)] += n
                if len(held) > HELD_WORDS:
                    yield flush()
        yield flush()

    return docs.select(text_col).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def near_in_list(words: list[str], agreed: int) -> Iterator[tuple[int, int]]:
    """Places ``i < j`` of near words in a sorted list whose words agree in their first ``agreed`` characters."""
    shared = [0] * len(words)
    for j in range(1, len(words)):
        a, b, k = words[j - 1], words[j], agreed
        while k < len(a) and k < len(b) and a[k] == b[k]:
            k += 1
        shared[j] = k
    for i, word in enumerate(words):
        size = len(word)
        # rows[d]: edits from the listed word's first d characters to the word's first d - 1, d and d + 1.
        rows = [(1, 0, 1)] * (agreed + 1)
        valid, dead = agreed, 1 << 30
        for j in range(i + 1, len(words)):
            same = shared[j]
            if same >= dead:
                continue
            other, dead = words[j], 1 << 30
            valid = min(valid, same)
            del rows[valid + 1 :]
            low, mid, high = rows[valid]
            for d in range(valid, len(other)):
                c = other[d]
                new_low = min(mid + 1, low + (d < 1 or d > size or word[d - 1] != c))
                new_mid = min(mid + (d >= size or word[d] != c), high + 1, new_low + 1)
                high = min(high + (d + 1 >= size or word[d + 1] != c), new_mid + 1)
                low, mid = new_low, new_mid
                rows.append((low, mid, high))
                if low > 1 and mid > 1 and high > 1:
                    dead = d + 1
                    break
            valid = len(rows) - 1
            if dead == 1 << 30 and -1 <= size - len(other) <= 1 and (low, mid, high)[size - len(other) + 1] == 1:
                yield i, j


def _listed(words: DataFrame) -> DataFrame:
    """Each word in the lists of its beginning and its end, for each length the shorter word of a pair can have."""
    least = F.explode(F.when(F.length("word") > MIN_LENGTH, F.array(F.length("word") - 1, F.length("word"))).otherwise(F.array(F.length("word"))))
    return _split(words.select("word", least.alias("least"), F.lit(0).alias("first"), F.lit(0).alias("last")))


def _split(rows: DataFrame) -> DataFrame:
    """Fix half of what is open in each word: its beginning in one list, its end in the other."""
    half = F.floor((F.col("least") - F.col("first") - F.col("last")) / 2).cast("int")
    beginning = F.struct((F.col("first") + half).alias("first"), F.col("last").alias("last"))
    end = F.struct(F.col("first"), (F.col("least") - F.col("first") - half).alias("last"))
    halves = rows.select("word", "least", F.explode(F.array(beginning, end)).alias("_fixed")).select("word", "least", "_fixed.*")
    return halves.select("*", F.expr("left(word, first)").alias("head"), F.expr("right(word, last)").alias("tail"))


def _search(rows: DataFrame) -> DataFrame:
    """``(word, other)`` for near words of the same list, each list in one task and read in order."""

    def pairs(key: tuple[int, str, str], words: list[str]) -> Iterator[tuple[str, str]]:
        least, head, tail = key
        back = len(tail) > len(head)
        listed = sorted(w[::-1] for w in words) if back else words
        for i, j in near_in_list(listed, max(len(head), len(tail))):
            # Two longer words meet in the lists of their own length.
            if min(len(listed[i]), len(listed[j])) == least:
                yield (listed[i][::-1], listed[j][::-1]) if back else (listed[i], listed[j])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists() -> Iterator[tuple[tuple[int, str, str], list[str]]]:
            now, words = None, []
            for batch in batches:
                for *key, word in zip(*(column.to_pylist() for column in batch.columns)):
                    if key != now:
                        if len(words) > 1:
                            yield tuple(now), words
                        now, words = key, []
                    words.append(word)
            if len(words) > 1:
                yield tuple(now), words

        found: list[tuple[str, str]] = []
        for key, words in lists():
            found.extend(pairs(key, words))
            if len(found) > PAIRS_PER_BATCH:
                yield pa.RecordBatch.from_pydict({"word": [a for a, _ in found], "other": [b for _, b in found]})
                found = []
        if found:
            yield pa.RecordBatch.from_pydict({"word": [a for a, _ in found], "other": [b for _, b in found]})

    ordered = rows.select(*KEY, "word").repartition(*KEY).sortWithinPartitions(*KEY, "word")
    return ordered.mapInArrow(run, "word string, other string")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, other)`` for all near pairs of the distinct words in ``word``, in both directions.

    Words have at least ``MIN_LENGTH`` characters.
    """
    rows, searched = _listed(words), []
    while True:
        is_open = F.col("least") - F.col("first") - F.col("last") > 1
        crowded = saved(rows.where(is_open).groupBy(*KEY).count().where(F.col("count") > BLOCK).select(*KEY), "crowded-lists")
        if crowded.isEmpty():
            searched.append(_search(rows))
            break
        searched.append(_search(rows.join(crowded, KEY, "left_anti")))
        rows = saved(_split(rows.join(crowded, KEY, "left_semi").drop("head", "tail")), "split-lists")
    found = reduce(DataFrame.unionAll, searched)
    pairs = found.select(F.least("word", "other").alias("word"), F.greatest("word", "other").alias("other")).distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))).alias("_pair")).select("_pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the steps ``word`` to ``form`` lead in the end; they never go round in circles.

    Every pass doubles the steps taken.
    """
    reached = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = saved(reached.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "forms")
        reached = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return reached


def spelling_variants(counts: DataFrame) -> DataFrame:
    """For every word of ``(word, n)`` its usual form: the most frequent near word, if frequent enough.

    Columns: ``word, n, n_near`` (near words), ``form`` and ``form_n`` (null without one), and ``root``, the last word
    that the forms lead to. Of equally frequent near words the first in code-point order counts.
    """
    near = near_words(counts.select("word")).join(counts.select(F.col("word").alias("other"), F.col("n").alias("_n")), "other")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("_n")).alias("less"), F.col("other"))).alias("_best"))
    usual = -F.col("_best.less") >= FORM_RATIO * F.col("n")
    found = saved(
        counts.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("_best.other")).alias("form"), F.when(usual, -F.col("_best.less")).alias("form_n")
        ),
        "usual-forms",
    )
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Variants among the words of all texts that have ``MIN_LENGTH`` letters and ``MIN_COUNT`` occurrences or more."""
    counts = count_words(docs, text_col).where((F.length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT))
    return spelling_variants(saved(counts, "vocabulary"))
