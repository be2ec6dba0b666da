"""URL filtering by prefix rules and a logistic regression on hashed character n-grams.

A rule names a host and the beginning of a path, as in ``example.com/en/``. It
fits its host and all subdomains where the url's path begins with the rule's;
the rule with the most characters wins. Urls that no rule fits are judged by a
classifier: logistic regression on the presence of hashed character n-grams of
the host and the path, trained from a small table of labelled urls.

Host and path are derived with built-in functions. A null url, or one without
``://``, has an empty host and path, which no rule fits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.tables import read_columns

SLOTS = 1 << 16
SIZES = (4, 5, 6)

# (rule, verdict): what crawls of this corpus may and may not use.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

# Words in the hosts of the labelled urls below. All urls are made up for training.
UNWANTED_WORDS = (
    "casino", "poker", "slots", "jackpot", "betting", "bets", "gamble", "roulette", "lottery", "adult", "xxx", "porn", "sex",
    "escort", "webcam", "nude", "dating", "hookup", "spam", "clickfarm", "linkfarm", "farm", "seo", "ads", "adserver", "banner",
    "track", "tracker", "popup", "doorway", "pills", "viagra", "cialis", "pharma", "steroids", "replica", "fake", "cheap",
    "discount", "free", "win", "prize", "bonus", "loan", "payday", "crypto", "forex", "torrent", "warez", "crack", "keygen",
    "malware", "phish", "virus", "scam", "bitcoin", "miracle", "diet", "followers", "coupon",
)
ORDINARY_WORDS = (
    "news", "times", "herald", "tribune", "library", "museum", "school", "college", "university", "science", "nature", "history",
    "garden", "kitchen", "recipes", "travel", "maps", "weather", "health", "clinic", "hospital", "city", "council", "parish",
    "books", "reader", "letters", "poetry", "music", "orchestra", "theatre", "cinema", "sports", "football", "cycling", "running",
    "engineering", "physics", "chemistry", "biology", "maths", "software", "python", "linux", "docs", "wiki", "forum", "journal",
    "review", "archive", "research", "institute", "society", "foundation", "charity", "village", "mountain", "river", "ocean",
    "forest", "birds", "astronomy", "law", "economy", "energy", "water", "bridge", "railway", "station", "harbour", "stone",
    "weaver", "hunter", "winter", "anderson", "another", "thinner", "tension", "shelter", "northern", "western", "lantern",
    "table", "stable", "marble", "noble", "fable", "cable", "double", "humble", "student", "parent", "talent", "garment", "event",
    "print", "plant", "front", "giant", "continent", "habitat", "format", "boat", "wheat", "combat", "nation", "fiction", "motion",
    "auction", "edition", "morning", "painting", "building", "spring", "father", "mother", "brother", "feather", "thread", "thesis",
)
# Most hosts have names without a meaning; these syllables make up some for the ordinary urls.
SYLLABLES = "an ar bel con dor en er fin gal hen in kel lan mor nor on per ren sol ter than ver wen".split()


def labelled_urls() -> list[tuple[str, str, int]]:
    """``(host, path, 1 if unwanted)`` built from the word lists, alike in everything but the words."""
    names = tuple(a + b for k, a in enumerate(SYLLABLES) for b in SYLLABLES[k % 3 :: 3])
    rows = []
    for label, words in ((1, UNWANTED_WORDS), (0, ORDINARY_WORDS + names)):
        for k, word in enumerate(words):
            other = words[(7 * k + 3) % len(words)]
            for n, name in enumerate((word, f"{word}-{other}", f"{other}{word}", f"{word}-{k % 9}", f"my-{word}")[: 5 if label else 3]):
                host = ("", "www.", "m.", "blog.")[(k + n) % 4] + name + (".example.com", ".example.net", ".example.org")[(k + 2 * n) % 3]
                rows.append((host, f"/{('en', 'de', 'fr', 'es')[(k + n) % 4]}/{1000 + 37 * k + n}{('', '.html', '/')[k % 3]}", label))
    return rows


def url_slots(host: str, path: str) -> list[int]:
    """Hash slots of the distinct character n-grams of a host and a path, kept apart; digits are alike."""
    path = "".join("0" if c.isdigit() else c for c in path.lower())
    grams = {
        f"{part}{text[k : k + size]}"
        for part, text in (("h", f"^{host}$"), ("p", f"^{path}$"))
        for size in SIZES
        for k in range(len(text) - size + 1)
    }
    return sorted({zlib.crc32(gram.encode("utf-8", "surrogatepass")) % SLOTS for gram in grams})


def train(rows: Sequence[tuple[str, str, int]], steps: int = 3000, rate: float = 0.5, decay: float = 3e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of the logistic regression, by gradient descent."""
    slots = [url_slots(host, path) for host, path, _ in rows]
    row, column = np.repeat(np.arange(len(rows)), [len(s) for s in slots]), np.concatenate([np.array(s, int) for s in slots])
    target = np.array([label for _, _, label in rows], float)
    weights, bias = np.zeros(SLOTS), 0.0
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.bincount(row, weights[column], len(rows)) - bias)) - target) / max(1, len(rows))
        weights -= rate * (np.bincount(column, error[row], SLOTS) + decay * weights)
        bias -= rate * error.sum()
    return weights, bias


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path without query and fragment; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, capitals, small), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, answer in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, answer).otherwise(verdict)
    return rule, verdict


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], examples: Sequence[tuple[str, str, int]], url_col: str = "url", threshold: float = 0.55) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``unwanted``, the classifier's probability."""
    shared = pages.sparkSession.sparkContext.broadcast(train(examples))

    @F.pandas_udf("double")
    def unwanted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        weights, bias = shared.value
        for hosts, paths in batches:
            scores = [bias + weights[url_slots(h, p)].sum() for h, p in zip(hosts, paths)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(scores, -30, 30))), dtype=float)

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "unwanted", "_url")]
    host, path = host_and_path(F.col("_url"))
    parts = pages.select(*kept, F.col(url_col).alias("_url")).select(*kept, host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumn("rule", rule).withColumn("_verdict", verdict).withColumn("unwanted", unwanted("host", "path"))
    other = F.when(F.col("unwanted") >= threshold, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("_verdict", other)).drop("_verdict")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every url of ``pages``."""
    judged = judge(read_columns(spark, folder, "pages", "page_id", "url"), RULES, labelled_urls())
    return judged.select("page_id", "host", "path", "rule", "verdict", "unwanted")
