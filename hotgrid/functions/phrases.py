"""Watch-list phrases: literal, case-sensitive substring matching.

A watch list is small in practice (tens of phrases), so by default it is
read once, checked against a size bound, and inlined into the plan: the
flag becomes one ``rlike`` over an alternation of quoted literals (a single
pass over the text per row, evaluated inside whole-stage codegen), and the
per-phrase matches become an array filter over literal structs. A list past
the bound is matched by an equi-join on a fixed-length prefix of each phrase
instead (:mod:`hotgrid.operators.matching`), so nothing unbounded is
collected or broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest watch list that is inlined into the plan as literals.
MAX_INLINE_PHRASES = 2000
MAX_INLINE_BYTES = 256 * 1024


def quote_literal(text: str) -> str:
    """Quote ``text`` for a Java regular expression so it matches itself only.

    Same rule as ``java.util.regex.Pattern.quote``: wrap in ``\\Q...\\E`` and
    split any ``\\E`` inside the text out of the quoted run.
    """
    if "\\E" not in text:
        return "\\Q" + text + "\\E"
    out = ["\\Q"]
    start = 0
    while True:
        at = text.find("\\E", start)
        if at < 0:
            break
        out.append(text[start:at])
        out.append("\\E\\\\E\\Q")
        start = at + 2
    out.append(text[start:])
    out.append("\\E")
    return "".join(out)


def any_phrase_pattern(phrases: list[str]) -> str | None:
    """One regular expression that finds any of ``phrases``; None for an empty list."""
    distinct = sorted(set(phrases))
    if not distinct:
        return None
    return "|".join(quote_literal(p) for p in distinct)


@cache
def _case_pairs() -> tuple[str, str]:
    """Characters that simple case folding changes, and what they become."""
    pairs = []
    for char in map(chr, range(0x20000)):
        # Where full folding gives several characters, simple folding takes the small letter, if it is one.
        folded = next((f for f in (char.casefold(), char.lower()) if len(f) == 1), char)
        if folded != char:
            pairs.append((char, folded))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def case_folded(text: Column | str) -> Column:
    """``text`` with each character brought to one case, its length unchanged."""
    return F.translate(text, *_case_pairs())


def _quoted(text: Column) -> Column:
    """:func:`quote_literal` for a column."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


# A part of a text begins or ends here without cutting a word: there aren't letters on both sides.
# Java looks behind by whole characters beyond U+FFFF only if the expression names one; U+10000 is a letter anyway.
WORD_EDGE = "(?:(?<![\\p{L}\U00010000])|(?!\\p{L}))"


def whole_pattern(phrase: Column) -> Column:
    """Regular expression for ``phrase`` where it cuts no word."""
    return F.concat(F.lit(WORD_EDGE), _quoted(phrase), F.lit(WORD_EDGE))


def near_pattern(phrase: Column) -> Column:
    """Regular expression for ``phrase`` with one character inserted, deleted or replaced, where it cuts no word."""
    size = F.length(phrase)

    def changed(place: Column) -> Column:
        before, after = _quoted(F.substring(phrase, F.lit(1), place)), _quoted(F.substring(phrase, place + 1, size))
        # One character more before ``after``; or one, or none, in place of its first.
        return F.concat(before, F.lit("(?:."), after, F.lit("|.?"), _quoted(F.substring(phrase, place + 2, size)), F.lit(")"))

    ways = F.array_join(F.transform(F.sequence(F.lit(0), size), changed), "|")
    return F.concat(F.lit(f"(?s){WORD_EDGE}(?:"), ways, F.lit(f"){WORD_EDGE}"))


@dataclass(frozen=True)
class WatchList:
    """The rows of a watch list, held as plan literals.

    ``rows`` keeps every (phrase_id, phrase) row, repeated phrases included.
    """

    rows: tuple[tuple[int, str], ...]

    @classmethod
    def from_rows(cls, rows: list[tuple[int, str]]) -> "WatchList":
        return cls(tuple(sorted((int(i), str(p)) for i, p in rows)))

    @classmethod
    def fits_inline(cls, phrases: DataFrame) -> bool:
        """Whether a phrase table is small enough to inline; reads only its size."""
        n, size = phrases.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("phrase")), F.lit(0))).first()
        return n <= MAX_INLINE_PHRASES and size <= MAX_INLINE_BYTES

    @classmethod
    def from_table(cls, phrases: DataFrame) -> "WatchList":
        """Read a ``(phrase_id, phrase)`` table after checking it is within the inline bound."""
        if not cls.fits_inline(phrases):
            raise ValueError("watch list is too large to inline; match it with a join instead")
        rows = phrases.where(F.col("phrase").isNotNull()).select("phrase_id", "phrase").collect()
        return cls.from_rows([(r.phrase_id, r.phrase) for r in rows])

    @property
    def phrases(self) -> list[str]:
        return [p for _, p in self.rows]

    def flag(self, text: Column | str) -> Column:
        """True where ``text`` contains at least one phrase (null text gives null)."""
        text = F.col(text) if isinstance(text, str) else text
        pattern = any_phrase_pattern(self.phrases)
        if pattern is None:
            return F.lit(False)
        return text.rlike(pattern)

    def as_array(self) -> Column:
        """ARRAY<STRUCT<phrase_id BIGINT, phrase STRING>> literal of all rows."""
        if not self.rows:
            return F.array().cast("array<struct<phrase_id:bigint,phrase:string>>")
        return F.array(
            *[
                F.struct(F.lit(i).cast("bigint").alias("phrase_id"), F.lit(p).alias("phrase"))
                for i, p in self.rows
            ]
        )

    def matched(self, text: Column | str) -> Column:
        """ARRAY of the (phrase_id, phrase) rows whose phrase occurs in ``text``."""
        text = F.col(text) if isinstance(text, str) else text
        return F.filter(self.as_array(), lambda r: F.contains(text, r["phrase"]))
