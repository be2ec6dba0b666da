"""Publishing side: corpus texts, round-robin assignment, phrase splicing and encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions import draws
from hotgrid.functions.phrases import WatchList
from hotgrid.operators.messages import encode_message
from hotgrid.operators.ordering import number_in_order

# Share of texts that receive a spliced phrase, and the default seed of the draws.
INJECT_SHARE = 0.2
DEFAULT_SEED = 2020
TEXT_FIELD = 3


def _dense_ids(df: DataFrame, order: str, name: str) -> DataFrame:
    numbered = number_in_order(df, [], [order], "_n")
    return numbered.withColumn(name, F.col("_n") - 1).drop("_n")


def corpus_texts(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """``(line_no, text_id, text)``: the third field of each corpus line, kept lines numbered from 0.

    ``quoted=False`` splits at every comma, ignoring quotes (a quoted text is
    cut at its first comma). ``quoted=True`` reads the line as a CSV record:
    a field starting with a double quote runs to the next lone quote and
    ``""`` inside it stands for one quote. Lines with fewer than three fields
    or an empty third field are dropped; a header line is data.
    """
    if quoted:
        record = F.from_csv("line", "f1 STRING, f2 STRING, f3 STRING", {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
        text = record["f3"]
    else:
        text = F.get(F.split("line", ",", TEXT_FIELD + 1), TEXT_FIELD - 1)
    kept = lines.select("line_no", text.alias("text")).where(F.col("text").isNotNull() & (F.length("text") > 0))
    return _dense_ids(kept, "line_no", "text_id").select("line_no", "text_id", "text")


def round_robin(points: DataFrame, texts: DataFrame) -> DataFrame:
    """``(seq, text_id, text)`` plus the point columns: the row with seq s gets text ``s mod n``."""
    n = texts.agg(F.count(F.lit(1))).scalar()
    keyed = points.withColumn("text_id", F.pmod(F.col("seq"), F.nullif(n, F.lit(0))))
    return keyed.join(texts.select("text_id", "text"), "text_id")


def _numbered_phrases(phrases: DataFrame) -> DataFrame:
    return _dense_ids(phrases.select("phrase_id", "phrase"), "phrase_id", "_pick").select("_pick", F.col("phrase").alias("_phrase"))


def splice(text: Column, phrase: Column, at: Column, drop_first_char: bool = False) -> Column:
    """Insert `` phrase `` after the first ``at`` characters.

    ``drop_first_char`` reproduces the original producer, which lost the
    first character of the text whenever ``at >= 1``.
    """
    head_start = F.lit(2) if drop_first_char else F.lit(1)
    head_len = (at - 1) if drop_first_char else at
    head = F.when(at >= 1, F.substring(text, head_start, F.greatest(head_len, F.lit(0)))).otherwise(F.lit(""))
    tail = F.substring(text, at + 1, F.greatest(F.length(text) - at, F.lit(0)) + 1)
    return F.concat(head, F.lit(" "), phrase, F.lit(" "), tail)


def inject_phrases(
    rows: DataFrame,
    phrases: DataFrame,
    share: float = INJECT_SHARE,
    seed: int = DEFAULT_SEED,
    drop_first_char: bool = False,
) -> DataFrame:
    """Splice a uniformly drawn phrase into a ``share`` of the rows, at a drawn position.

    Draws are keyed by ``seq`` (see :mod:`hotgrid.functions.draws`). Adds
    ``phrase`` (null when nothing was spliced) and replaces ``text``. A watch
    list within the inline bound is picked from as a literal array, with no
    join; a larger one is joined on the drawn index for the chosen rows only,
    so the unchosen majority never meets a join key.
    """
    chosen = draws.uniform("seq", seed, "inject") < F.lit(share)
    marked = rows.withColumn("_chosen", chosen)
    if WatchList.fits_inline(phrases):
        listed = [p for _, p in WatchList.from_table(phrases).rows]
        if not listed:
            return rows.withColumn("phrase", F.lit(None).cast("string"))
        pick = draws.index_below("seq", len(listed), seed, "phrase")
        options = F.array(*[F.lit(p) for p in listed])
        picked = marked.withColumn("_phrase", F.when(F.col("_chosen"), F.element_at(options, (pick + 1).cast("int"))))
    else:
        numbered = _numbered_phrases(phrases)
        n = numbered.agg(F.count(F.lit(1))).scalar()
        lucky = marked.where(F.col("_chosen")).withColumn("_pick", draws.index_below("seq", n, seed, "phrase"))
        joined = lucky.join(numbered, "_pick").drop("_pick")
        rest = marked.where(~F.col("_chosen")).withColumn("_phrase", F.lit(None).cast("string"))
        picked = joined.unionByName(rest)
    at = draws.index_below("seq", F.greatest(F.length("text"), F.lit(1)), seed, "position").cast("int")
    spliced = F.when(F.col("_phrase").isNotNull(), splice(F.col("text"), F.col("_phrase"), at, drop_first_char))
    return (
        picked.withColumn("text", F.coalesce(spliced, F.col("text")))
        .withColumnRenamed("_phrase", "phrase")
        .drop("_chosen")
    )


def encode_rows(rows: DataFrame) -> DataFrame:
    """Rows whose x and y are both present, with the wire ``value``."""
    present = rows.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return present.withColumn("value", encode_message("x", "y", "text"))
