"""Flagging messages and listing the watch-list phrases each one contains.

Matching is a literal, case-sensitive substring test: ``influence`` contains
``flu``; ``Flu`` does not; ``flu `` needs its blank; an empty phrase matches
every text; an empty list matches nothing.

Three strategies give the same rows:

* :class:`InlineMatcher` -- the list is inlined into the plan (the usual
  case; no join, no shuffle, stream-friendly).
* :class:`AutomatonMatcher` -- for lists of up to a few hundred thousand phrases:
  each task reads a text once, whatever the number of phrases.
* :class:`IndexedMatcher` -- for a list of any size, in batches and streams: the
  places of each text are equi-joined to the phrases on how they begin, and
  confirmed on the characters that follow.

:func:`matcher_for` picks one after checking the size of the list.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.phrases import WatchList

MAX_WINDOW = 8
# Largest list that is sent to every worker, counting what each row costs beside its text.
MAX_AUTOMATON_BYTES = 32 << 20
ROW_BYTES = 64


class InlineMatcher:
    """Matches against a watch list held as plan literals."""

    def __init__(self, watch: WatchList):
        self.watch = watch

    def keep_flagged(self, df: DataFrame, key: list[str], text: str = "text") -> DataFrame:
        """Rows whose text contains at least one phrase, each once."""
        return df.where(self.watch.flag(text))

    def matches(self, df: DataFrame, key: list[str], text: str = "text") -> DataFrame:
        """One row per input row and watch-list row whose phrase occurs in the text."""
        hit = F.explode(self.watch.matched(text)).alias("_hit")
        return df.select("*", hit).select(
            *[F.col(c) for c in df.columns], F.col("_hit.phrase_id").alias("phrase_id"), F.col("_hit.phrase").alias("phrase")
        )

    def flag_column(self, text: str = "text"):
        return self.watch.flag(text)


_automata: dict[str, ahocorasick.Automaton] = {}


def _automaton(name: str, phrases: Broadcast) -> ahocorasick.Automaton:
    """The automaton that finds ``phrases``, built once in each Python worker and kept under ``name``."""
    if name not in _automata:
        _automata.clear()
        built = _automata[name] = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, phrase in enumerate(phrases.value):
            if phrase:
                built.add_word(phrase, number)
        built.make_automaton()
    return _automata[name]


class AutomatonMatcher(InlineMatcher):
    """Matches against a watch list sent to every worker, all phrases in one pass over the text.

    The list must be within ``MAX_AUTOMATON_BYTES``. Texts reach Python in Arrow batches.
    """

    def __init__(self, phrases: DataFrame):
        spark = phrases.sparkSession
        rows = phrases.where(F.col("phrase").isNotNull()).select("phrase_id", "phrase").collect()
        self.distinct = sorted({row.phrase for row in rows})
        number = {phrase: n for n, phrase in enumerate(self.distinct)}
        self.rows = spark.createDataFrame([(number[r.phrase], r.phrase_id, r.phrase) for r in rows], "_number int, phrase_id bigint, phrase string")
        sent, name = spark.sparkContext.broadcast(self.distinct), uuid.uuid4().hex
        always = [number[""]] if "" in number else []

        def numbers(texts: pd.Series) -> pd.Series:
            found = _automaton(name, sent)
            # An automaton without words can't search.
            search = found.iter if len(found) else lambda text: ()
            return texts.map(lambda text: None if text is None else always + sorted({n for _, n in search(text)}))

        self._numbers = F.pandas_udf(numbers, "array<int>")

    def flag_column(self, text: str = "text") -> Column:
        return F.size(self._numbers(text)) > 0

    def keep_flagged(self, df: DataFrame, key: list[str], text: str = "text") -> DataFrame:
        """Rows whose text contains at least one phrase, each once."""
        return df.where(self.flag_column(text))

    def matches(self, df: DataFrame, key: list[str], text: str = "text") -> DataFrame:
        """One row per input row and watch-list row whose phrase occurs in the text."""
        hits = df.select("*", F.explode(self._numbers(text)).alias("_number"))
        return hits.join(F.broadcast(self.rows), "_number").drop("_number")


class IndexedMatcher:
    """Matches against a watch list of any size kept as a table, through an equi-join on phrase beginnings.

    A phrase is found by its first ``MAX_WINDOW`` characters, or by all of
    them if it is shorter, so a short phrase doesn't make the long ones less
    selective. Each place in a text yields its beginnings and as many
    characters as the longest phrase has, which confirm a match on the spot.
    An empty phrase begins, and matches, at every text once.
    """

    def __init__(self, phrases: DataFrame):
        self.phrases = (
            phrases.where(F.col("phrase").isNotNull())
            .select("phrase_id", "phrase")
            .withColumn("_head", F.substring("phrase", 1, MAX_WINDOW))
        )
        # At most MAX_WINDOW + 1 different lengths.
        lengths = self.phrases.agg(F.collect_set(F.length("_head")), F.max(F.length("phrase"))).first()
        self.lengths, self.longest = sorted(lengths[0]), lengths[1] or 0

    def _beginning(self, text: Column, length: int) -> Callable[[Column], Column]:
        """For a place in ``text``, its first ``length`` characters and as many as any phrase needs."""
        return lambda place: F.struct(
            F.substring(text, place, F.lit(length)).alias("head"), F.substring(text, place, F.lit(self.longest)).alias("rest")
        )

    def _hits(self, df: DataFrame, text: str) -> DataFrame:
        """Columns of ``df`` but the text, with the phrases found; a row may repeat."""
        size = F.length(text)
        heads = [F.when(size.isNotNull(), F.array(F.struct(F.lit("").alias("head"), F.lit("").alias("rest"))))] if 0 in self.lengths else []
        for k in [k for k in self.lengths if k]:
            heads.append(F.when(size >= k, F.transform(F.sequence(F.lit(1), size - k + 1), self._beginning(F.col(text), k))))
        none = F.array().cast("array<struct<head:string,rest:string>>")
        found = F.array_distinct(F.concat(none, *[F.coalesce(h, none) for h in heads]))
        kept = [c for c in df.columns if c != text]
        places = df.select(*kept, F.explode(found).alias("_at")).select(*kept, F.col("_at.head").alias("_head"), "_at.rest")
        return places.join(self.phrases, "_head").where(F.startswith("rest", F.col("phrase"))).drop("_head", "rest")

    def matches(self, df: DataFrame, key: list[str], text: str = "text") -> DataFrame:
        """One row per input row and watch-list row whose phrase occurs in the text.

        A stream can't be joined with itself to fetch its texts: its rows come
        without the text and may repeat.
        """
        if df.isStreaming:
            return self._hits(df, text)
        return df.join(self._hits(df.select(*key, text), text).distinct(), key)

    def keep_flagged(self, df: DataFrame, key: list[str], text: str = "text") -> DataFrame:
        """Rows whose text contains at least one phrase; those of a stream as in :meth:`matches`."""
        if df.isStreaming:
            return self._hits(df, text).drop("phrase_id", "phrase")
        hits = self._hits(df.select(*key, text), text).select(*key).distinct()
        return df.join(hits, key, "left_semi")


def matcher_for(phrases: DataFrame) -> InlineMatcher | IndexedMatcher:
    """The matcher for a ``(phrase_id, phrase)`` table, by the size of the list."""
    if WatchList.fits_inline(phrases):
        return InlineMatcher(WatchList.from_table(phrases))
    size = phrases.agg(F.sum(F.octet_length("phrase") + ROW_BYTES)).first()[0] or 0
    return AutomatonMatcher(phrases) if size <= MAX_AUTOMATON_BYTES else IndexedMatcher(phrases)
