"""Scoring texts with a hierarchical Pitman-Yor language model.

A token is a word or the end of a text. Every sequence of two words is a
restaurant whose customers are the tokens seen after it. Each table serves one
token and sends one customer to the restaurant of the shorter context, the last
word alone; its tables send theirs to the root, which rests on a uniform choice
among the known tokens and one unknown. Tokens that are rare after two words
thus borrow from those after the last, and these from all.

Contexts grow with the corpus as words do, so they are dealt out. Each token is
sent once, in packed arrays, to the part that holds its last word's contexts,
long and short; every pass reads that one shuffle again. The root is dealt out by
word, and parts exchange only counts of words with it. A last word too frequent
for one part has its pairs spread over all; its shorter context is then kept with
the root. A sample of texts tells which words are frequent. It decides where
tokens go and how they are packed, not what is counted.
Words and contexts are named by 64-bit hashes.

Seatings are sampled by Gibbs sweeps from the longest contexts to the root. The
customers of a row enter one by one (from the 33rd on, in groups of a sixteenth
of those seated) and open a table or join one with the probabilities of the
process, given the other rows' seats in the sweep before. A single customer has
one table, so only rows with more are drawn. In the last sweep each is drawn
``DRAWS`` times: the last draw goes on to the shorter context, the mean to the
probabilities. Draws are repeatable: a later pass draws the earlier sweeps again
instead of storing them.

Null and blank texts are the end token alone. Each row is scored by itself,
repeated or not.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.tables import read_columns
from hotgrid.llm.text_samples import remainder

DISCOUNT, STRENGTH = 0.8, 1.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.6, 1.0
ROUNDS, DRAWS = 2, 3
# Words whose hashes are remembered.
HELD_WORDS = 400_000
# Tokens of a part, and of the arrays packed at once.
PART_TOKENS, CHUNK_TOKENS = 2_500_000, 500_000
# Texts sampled for frequent words, and how many of these get short codes.
SAMPLED_TEXTS, SHORT_CODES = 4_000, 65_535

END = b"\n"
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
PAIR = np.int64(0x1E3779B97F4A7C15)


def tokens_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words between white space, then the end."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split() if text else []
    words.append(END)
    return words


def word_keys(words: np.ndarray) -> np.ndarray:
    """64-bit hashes of an array of words."""
    return hash_array(words, categorize=False).view(np.int64)


class WordKeys(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        key = self[word] = int(word_keys(np.array([word], object))[0])
        return key


def token_keys(text: str | None, keys: WordKeys) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``pair``, ``last`` and ``word`` by which a model's tables name each token; before its first a text counts as ended twice."""
    tokens = tokens_of(text)
    word = np.fromiter(map(keys.__getitem__, [END, END, *tokens]), np.int64, len(tokens) + 2)
    return word[:-2] * PAIR + word[1:-1], word[1:-1], word[2:]


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables that each group of ``customers`` takes; ``opening`` is the weight of a new table."""
    tables = np.minimum(customers, 1).astype(np.float64)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        group = np.minimum(max(1, seated // 16), customers[active] - seated)
        chance = opening[active] / (opening[active] + seated - discount * tables[active])
        if seated < 33:
            tables[active] += draw.random(len(active)) < chance
            seated += 1
        else:
            tables[active] += draw.binomial(group, np.clip(chance, 0, 1))
            seated += max(1, seated // 16)
        active = active[customers[active] > seated]
    return tables


def packed(array: np.ndarray) -> tuple[str, int, bytes]:
    """``array`` compressed, its bytes sorted by their place in a number."""
    raw = array.view(np.uint8).reshape(len(array), array.itemsize).T.tobytes()
    return array.dtype.str, len(raw), pa.compress(raw, "zstd", asbytes=True)


def unpacked(kind: str, size: int, data: bytes) -> np.ndarray:
    """The array that :func:`packed` compressed."""
    raw = np.frombuffer(pa.decompress(data, size, "zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each key, numbered in the order of keys, and one place of every group."""
    # Places in the low bits let whole numbers be sorted, which is far faster than sorting places by key. What then
    # remains out of order differs in those bits alone.
    low = np.int64((1 << len(keys).bit_length()) - 1)
    order = np.sort((keys & ~low) | np.arange(len(keys))) & low
    ranked = keys[order]
    if np.any(ranked[1:] < ranked[:-1]):
        order = order[np.argsort(ranked, kind="stable")]
        ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    of = np.empty(len(keys), np.int64)
    of[order] = np.cumsum(new) - 1
    return of, order[new]


def summed(of: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``values`` by group."""
    return np.bincount(of, values, size)


@dataclass
class Layout:
    """Where tokens go: the number of ``parts``, sorted ``common`` words with short codes, and last words ``spread`` over all parts."""

    parts: int
    common: np.ndarray
    spread: np.ndarray

    def home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) % np.uint64(self.parts)).astype(np.int64)


def layout_of(texts: DataFrame) -> Layout:
    """The layout for one column of texts, from a sample of them."""
    share = min(1.0, SAMPLED_TEXTS / max(1, texts.count()))

    def count(rows: Iterable) -> Iterator[tuple[int, int]]:
        counts = Counter(word for (text,) in rows for word in tokens_of(text))
        return zip(word_keys(np.array([*counts], object)).tolist(), counts.values())

    counts = (texts if share == 1 else texts.sample(share, seed=1)).rdd.mapPartitions(count).reduceByKey(add)
    tokens = counts.values().sum() / share
    top = counts.top(SHORT_CODES, key=lambda row: (row[1], row[0]))
    common = np.sort(np.array([word for word, _ in top], np.int64))
    spread = [word for word, n in top if n / share > PART_TOKENS / 4]
    return Layout(max(1, round(tokens / PART_TOKENS)), common, np.sort(np.array(spread, np.int64)))


def dealt(docs: DataFrame, layout: Layout, scored: bool) -> RDD:
    """The tokens of ``docs`` (id, text, whether to learn from it) in packed chunks by part; ids only of texts to be ``scored``."""

    def chunks(task: int, rows: Iterable) -> Iterator[tuple]:
        number = 0
        # Texts to learn from and others have chunks of their own.
        waiting = {True: ([], []), False: ([], [])}
        held = Counter()

        def packed_chunk(learned: bool) -> Iterator[tuple]:
            nonlocal number
            ids, texts = waiting[learned]
            waiting[learned], held[learned] = ([], []), 0
            # Task and number make a chunk's name.
            name = (task * 1_000_003 + number) * 2 + (not scored)
            number += 1
            sizes = np.array([len(words) for words in texts])
            if scored:
                yield name % layout.parts, ("ids", name, ids, sizes)
            encoded = pa.array([word for words in texts for word in (END, END, *words)], pa.binary()).dictionary_encode()
            distinct = word_keys(encoded.dictionary.to_numpy(zero_copy_only=False))
            code = np.searchsorted(layout.common, distinct)
            code[layout.common[np.minimum(code, len(layout.common) - 1)] != distinct] = SHORT_CODES
            places = encoded.indices.to_numpy()
            word, code = distinct[places], code.astype(np.uint16)[places]
            # Two places before a text belong to no token.
            token = np.ones(len(word), bool)
            starts = np.cumsum(sizes + 2) - sizes - 2
            token[starts] = token[starts + 1] = False
            at = np.flatnonzero(token)
            first, last = word[at - 2], word[at - 1]
            part = layout.home(np.where(np.isin(last, layout.spread), first * PAIR + last, last))
            order = np.argsort(part, kind="stable")
            text = np.repeat(np.arange(len(sizes)), sizes)
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                places = np.concatenate([at[own] - 2, at[own] - 1, at[own]])
                codes = code[places]
                rare = word[places[codes == SHORT_CODES]]
                runs = np.bincount(text[own], minlength=len(sizes)).astype(np.uint32)
                yield int(part[own[0]]), ("tokens", name, learned, scored, packed(codes), packed(rare), packed(runs))

        for id_, text, learned in rows:
            tokens = tokens_of(text)
            ids, texts = waiting[learned]
            ids.append(id_)
            texts.append(tokens)
            held[learned] += len(tokens)
            if held[learned] >= CHUNK_TOKENS:
                yield from packed_chunk(learned)
        for learned in (True, False):
            if waiting[learned][0]:
                yield from packed_chunk(learned)

    return docs.rdd.mapPartitionsWithIndex(chunks).partitionBy(layout.parts)


def redrawn(n: np.ndarray, opening: Callable[[np.ndarray], np.ndarray], discount: float, level: int, sweep: int, part: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables of rows with ``n`` customers and, in the last sweep, their mean; ``opening`` is the weight of a new table for rows of several."""
    tables, several = np.minimum(n, 1), np.flatnonzero(n > 1)
    mean, draw = tables.copy(), np.random.default_rng([level, sweep, part])
    customers, weight = n[several].astype(np.int64), opening(several)
    draws = [seat(customers, weight, discount, draw) for _ in range(DRAWS if sweep == ROUNDS else 1)]
    tables[several], mean[several] = draws[-1], np.mean(draws, 0)
    return tables, mean


class Totals:
    """Sums over the root and over the shorter contexts kept with it."""

    def __init__(self, sums: np.ndarray) -> None:
        customers, tables, self.known, self.tokens = sums[:4]
        self.scale = ROOT_STRENGTH + customers
        # The probability of an unknown token.
        self.unknown = (ROOT_STRENGTH + ROOT_DISCOUNT * tables) / self.scale / (self.known + 1)
        self.customers, self.tables = sums[4:].reshape(2, -1)


def opening_weight(seated: np.ndarray, tables: np.ndarray, own: np.ndarray, rest: np.ndarray | float, scale: np.ndarray | float) -> np.ndarray:
    """Weight of a new table in a context with ``seated`` tables: the shorter context's probability without the row's own customers there."""
    return (STRENGTH + DISCOUNT * seated) * (np.maximum(own - tables, 0) + rest) / (scale - tables)


class Contexts:
    """The contexts of one part: rows of a word after two words, after the last, and alone."""

    def __init__(self, layout: Layout, part: int, chunks: list[tuple]) -> None:
        self.layout, self.part = layout, part
        self.chunks = sorted(chunks, key=lambda chunk: chunk[1])
        words, learned = [], []
        for _, _, learn, _, codes, rare, _ in self.chunks:
            code = unpacked(*codes)
            word = layout.common[np.minimum(code, len(layout.common) - 1)]
            word[code == SHORT_CODES] = unpacked(*rare)
            words.append(word.reshape(3, -1))
            learned.append(np.full(len(word) // 3, learn))
        first, last, word = np.concatenate(words, 1) if words else np.empty((3, 0), np.int64)
        pair = first * PAIR + last
        self.row, at = groups(pair * PAIR + word)
        self.n = summed(self.row, np.concatenate(learned) if learned else np.empty(0), len(at))
        self.pair_key, last, word = pair[at], last[at], word[at]
        self.short, at = groups(last * PAIR + word)
        self.last_key, self.short_word = last[at], word[at]
        self.word, at = groups(self.short_word)
        self.word_key = self.short_word[at]
        self.spread = np.flatnonzero(np.isin(self.last_key, layout.spread))
        # What the root is asked for: each word, and each word after a last word that is spread.
        self.context = np.concatenate([np.zeros(len(at), np.int64), self.last_key[self.spread]])
        self.asked = np.concatenate([self.word_key, self.short_word[self.spread]])
        home = layout.home(self.asked)
        self.order = np.argsort(home, kind="stable")
        self.bounds = np.searchsorted(home[self.order], np.arange(layout.parts + 1))

    def sent(self, *columns: np.ndarray) -> Iterator[tuple]:
        """``columns`` of what is asked for, by the part of the root that has the word."""
        columns = [column[self.order] for column in columns]
        for home, (start, end) in enumerate(zip(self.bounds[:-1], self.bounds[1:])):
            if end > start:
                yield home, (self.part, [packed(column[start:end]) for column in columns])

    def sums(self, rows: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """What goes to the root: ``rows`` of shorter contexts summed by word, and ``spread`` of those kept there."""
        own = rows.copy()
        own[self.spread] = 0
        return np.concatenate([summed(self.word, own, len(self.word_key)), spread[self.spread]])

    def seated(self, answers: list[np.ndarray], totals: list[Totals]) -> None:
        """Draw one sweep for each of ``answers`` but the one after the last sweep, which gives the probabilities."""
        shorts = len(self.short_word)
        tables = self.mean = np.minimum(self.n, 1)
        n = self.mean_n = summed(self.short, tables, shorts)
        short_tables = self.short_mean = np.minimum(n, 1)
        if answers:
            self.pair, self.pair_at = groups(self.pair_key)
            self.last, self.last_at = groups(self.last_key)
            pairs, lasts = len(self.pair_at), len(self.last_at)
        for sweep, (answer, total) in enumerate(zip(answers, totals)):
            own_root, rest = answer[: len(self.word_key)][self.word], total.unknown * total.scale
            final = sweep == ROUNDS
            if final:
                n, short_tables = self.mean_n, np.minimum(self.short_mean, self.mean_n)
            scale = STRENGTH + summed(self.last, n, lasts)[self.last]
            seated = summed(self.last, short_tables, lasts)[self.last]
            own = n - DISCOUNT * short_tables
            kept = np.searchsorted(self.layout.spread, self.last_key[self.spread])
            scale[self.spread], seated[self.spread] = STRENGTH + total.customers[kept], total.tables[kept]
            own[self.spread] = answer[len(self.word_key) :]
            left = STRENGTH + DISCOUNT * seated
            above = left * (own_root + rest) / total.scale
            if final:
                self.word_chance = answer[: len(self.word_key)] / total.scale + total.unknown
                self.short_left, self.short_chance = left / scale, (own + above) / scale
                scale = STRENGTH + summed(self.pair, self.n, pairs)
                self.pair_left = (STRENGTH + DISCOUNT * summed(self.pair, self.mean, pairs)) / scale
                self.chance = (self.n - DISCOUNT * self.mean) / scale[self.pair] + self.pair_left[self.pair] * self.short_chance[self.short]
                return
            after_two = summed(self.pair, tables, pairs)

            def two(k: np.ndarray, t=tables) -> np.ndarray:
                j = self.short[k]
                return opening_weight(after_two[self.pair[k]], t[k], own[j], above[j], scale[j])

            def one(k: np.ndarray, t=short_tables) -> np.ndarray:
                return opening_weight(seated[k], t[k], own_root[k], rest, total.scale)

            tables, self.mean = redrawn(self.n, two, DISCOUNT, 2, sweep + 1, self.part)
            n, self.mean_n = summed(self.short, tables, shorts), summed(self.short, self.mean, shorts)
            # Rows of last words that are spread are drawn where the root is.
            alone = n.copy()
            alone[self.spread] = 0
            short_tables, self.short_mean = redrawn(alone, one, DISCOUNT, 1, sweep + 1, self.part)
        self.up = self.sums(short_tables, n), self.sums(self.short_mean, self.mean_n)


class Root:
    """One part of the root, with the shorter contexts kept there."""

    def __init__(self, layout: Layout, part: int, sent: list[list[tuple]]) -> None:
        """``sent`` has what each part sent in each sweep."""
        self.layout, self.part = layout, part
        self.senders = [sender for sender, _ in sorted(sent[0], key=lambda x: x[0])]
        columns = [[[unpacked(*c) for c in data] for _, data in sorted(sweep, key=lambda x: x[0])] for sweep in sent]
        self.bounds = np.cumsum([len(data[0]) for data in columns[0]])[:-1]
        (context, word, total, *first), *later = ([np.concatenate(c) for c in zip(*sweep)] for sweep in columns)
        self.columns = [first, *later]
        self.of, at = groups(word)
        self.size = len(at)
        self.total = summed(self.of, total, self.size)
        self.kept = np.flatnonzero(context)
        self.short, at = groups(context[self.kept] * PAIR + word[self.kept])
        self.word = self.of[self.kept][at]
        self.last = np.searchsorted(layout.spread, context[self.kept][at])

    def seated(self, totals: list[Totals]) -> None:
        """Seats after all sweeps that were sent."""
        shorts = len(self.word)
        for sweep, (down, down_mean) in enumerate(self.columns):
            n, mean_n = (summed(self.short, x[self.kept], shorts) for x in (down, down_mean))
            if sweep:
                total = totals[sweep - 1]
                own, rest = root_n - ROOT_DISCOUNT * root_tables, total.unknown * total.scale

                def one(k: np.ndarray, t=tables) -> np.ndarray:
                    return opening_weight(total.tables[self.last[k]], t[k], own[self.word[k]], rest, total.scale)

                tables, mean = redrawn(n, one, DISCOUNT, 3, sweep, self.part)
            else:
                tables = mean = np.minimum(n, 1)
            alone = [x.copy() for x in (down, down_mean)]
            for x in alone:
                x[self.kept] = 0
            root_n, root_mean_n = (summed(self.of, x, self.size) + summed(self.word, y, self.size) for x, y in zip(alone, (tables, mean)))
            if sweep:
                root_tables, root_mean = redrawn(root_n, lambda k: np.full(len(k), rest), ROOT_DISCOUNT, 0, sweep, self.part)
            else:
                root_tables = np.minimum(root_n, 1)
        if len(self.columns) > ROUNDS:
            # Means of separate draws: no row may have more tables than customers.
            n, tables, root_n, root_tables = mean_n, np.minimum(mean, mean_n), root_mean_n, np.minimum(root_mean, root_mean_n)
        lasts = len(self.layout.spread)
        sums = [root_n.sum(), root_tables.sum(), (root_n > 0).sum(), self.total.sum()]
        self.sums = np.concatenate([sums, summed(self.last, n, lasts), summed(self.last, tables, lasts)])
        self.answer = (root_n - ROOT_DISCOUNT * root_tables)[self.of]
        self.answer[self.kept] = (n - DISCOUNT * tables)[self.short]

    def answers(self) -> Iterator[tuple]:
        """What each part asked for and, after the last sweep, how often its words occur."""
        columns = [self.answer] + [self.total[self.of]] * (len(self.columns) > ROUNDS)
        for part, *answer in zip(self.senders, *(np.split(column, self.bounds) for column in columns)):
            yield part, ("answer", len(self.columns) - 1, self.part, *map(packed, answer))


def by_part(rows: Iterable[tuple]) -> Iterator[tuple[int, list]]:
    """The values of each key of one partition."""
    found = defaultdict(list)
    for key, value in rows:
        found[key].append(value)
    while found:
        yield found.popitem()


def contexts_of(layout: Layout, part: int, items: list[tuple], totals: list[Totals]) -> tuple[Contexts, np.ndarray]:
    """The seated contexts of a part, and how often each of its words occurs."""
    contexts = Contexts(layout, part, [item for item in items if item[0] == "tokens"])
    answers = []
    for sweep in range(len(totals)):
        got = sorted((item[2:] for item in items if item[0] == "answer" and item[1] == sweep), key=lambda x: x[0])
        columns = np.zeros((2, len(contexts.asked)))
        for k in range(len(got[0]) - 1 if got else 0):
            columns[k, contexts.order] = np.concatenate([unpacked(*item[k + 1]) for item in got])
        answers.append(columns[0])
    contexts.seated(answers, totals)
    return contexts, columns[1][: len(contexts.word_key)] if totals else np.empty(0)


def sampled(tokens: RDD, layout: Layout) -> tuple[RDD, list[Totals]]:
    """``tokens`` with the root's answers to every part after each sweep, and the totals."""
    totals, sent = [], None
    for sweep in range(ROUNDS + 1):

        def up(rows: Iterable, known=tuple(totals), sweep=sweep) -> Iterator[tuple]:
            for part, items in by_part(rows):
                contexts, _ = contexts_of(layout, part, items, list(known))
                columns = contexts.up
                if not sweep:
                    times = summed(contexts.word[contexts.short], contexts.n, len(contexts.word_key))
                    columns = contexts.context, contexts.asked, np.concatenate([times, np.zeros(len(contexts.spread))]), *columns
                yield from ((home, (sweep, *data)) for home, data in contexts.sent(*columns))

        def roots(rows: Iterable, known=tuple(totals), sweep=sweep) -> Iterator[Root]:
            for part, items in by_part(rows):
                root = Root(layout, part, [[item[1:] for item in items if item[0] == k] for k in range(sweep + 1)])
                root.seated(list(known))
                yield root

        counts = tokens.mapPartitions(up).partitionBy(layout.parts)
        sent = counts if sent is None else sent.union(counts)
        nothing = np.zeros(4 + 2 * len(layout.spread))
        totals.append(Totals(sent.mapPartitions(lambda rows, roots=roots: (root.sums for root in roots(rows))).fold(nothing, add)))
        answers = sent.mapPartitions(lambda rows, roots=roots: (answer for root in roots(rows) for answer in root.answers()))
        tokens = tokens.union(answers.partitionBy(layout.parts))
    return tokens, totals


@dataclass
class Model:
    """Probabilities ``chance`` of words after two words, after one and alone, and what contexts leave to shorter ones.

    ``pairs`` has ``pair, word, chance``, ``lasts`` has ``last, word, chance``, ``words`` has ``word, chance, total``,
    ``pair_rest`` and ``last_rest`` have ``left`` for each context.
    """

    spark: SparkSession
    layout: Layout
    tokens: RDD
    seated: RDD
    totals: list[Totals]

    @property
    def unknown(self) -> float:
        return float(self.totals[-1].unknown)

    def _table(self, schema: str, columns: Callable[[Contexts, np.ndarray], tuple]) -> DataFrame:
        layout, totals = self.layout, self.totals

        def rows(items: Iterable) -> Iterator[tuple]:
            for part, own in by_part(items):
                yield from zip(*(column.tolist() for column in columns(*contexts_of(layout, part, own, totals))))

        return self.spark.createDataFrame(self.seated.mapPartitions(rows), schema).distinct()

    @property
    def pairs(self) -> DataFrame:
        return self._table("pair bigint, word bigint, chance double", lambda c, _: (c.pair_key, c.short_word[c.short], c.chance))

    @property
    def lasts(self) -> DataFrame:
        return self._table("last bigint, word bigint, chance double", lambda c, _: (c.last_key, c.short_word, c.short_chance))

    @property
    def words(self) -> DataFrame:
        return self._table("word bigint, chance double, total double", lambda c, total: (c.word_key, c.word_chance, total))

    @property
    def pair_rest(self) -> DataFrame:
        return self._table("pair bigint, left double", lambda c, _: (c.pair_key[c.pair_at], c.pair_left))

    @property
    def last_rest(self) -> DataFrame:
        return self._table("last bigint, left double", lambda c, _: (c.last_key[c.last_at], c.short_left[c.last_at]))


def learn(texts: DataFrame) -> Model:
    """The model of one column of training texts."""
    layout = layout_of(texts)
    tokens = dealt(texts.select(F.lit(None), texts.columns[0], F.lit(True)), layout, scored=False)
    return Model(texts.sparkSession, layout, tokens, *sampled(tokens, layout))


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``base_score`` is the add-one unigram model's log10 probability of the text, ``score`` this model's. The model's
    seats are drawn again, with the same result, beside the contexts of ``docs``.
    """
    tokens = dealt(docs.select(id_col, text_col, F.lit(False)), model.layout, scored=True)
    return scores(docs, model.tokens.union(tokens), model.layout, id_col)


def learn_and_score(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all ``docs``, as :func:`score_texts` does, with a model of those that are ``learned`` from; tokens are sent once for both."""
    layout = layout_of(docs.select(text_col))
    return scores(docs, dealt(docs.select(id_col, text_col, learned), layout, scored=True), layout, id_col)


def scores(docs: DataFrame, tokens: RDD, layout: Layout, id_col: str) -> DataFrame:
    """The scores of the texts among ``tokens`` that are to be scored."""
    seated, totals = sampled(tokens, layout)
    train_tokens, norm = int(totals[-1].tokens), float(np.log10(totals[-1].tokens + totals[-1].known + 1))

    def parts(rows: Iterable) -> Iterator[tuple]:
        for part, items in by_part(rows):
            yield from ((item[1], item[2:]) for item in items if item[0] == "ids")
            contexts, total = contexts_of(layout, part, items, totals)
            total = total[contexts.word[contexts.short]]
            columns = np.log10(contexts.chance), np.log10(total + 1), total > 0
            start = 0
            for _, name, _, scored, _, _, runs in contexts.chunks:
                runs = unpacked(*runs)
                text = np.repeat(np.arange(len(runs)), runs)
                row = contexts.row[start : start + len(text)]
                start += len(text)
                if scored:
                    yield name, tuple(packed(summed(text, column[row], len(runs))[runs > 0]) for column in columns) + (packed(runs > 0),)

    def texts(rows: Iterable) -> Iterator[tuple]:
        for _, items in by_part(rows):
            ids, sizes = next(item for item in items if len(item) == 2)
            sums = np.zeros((3, len(ids)))
            for *columns, there in (item for item in items if len(item) == 4):
                sums[:, unpacked(*there)] += [unpacked(*column) for column in columns]
            score, base, known = sums
            for row in zip(ids, sizes.tolist(), known.astype(int).tolist(), (base - sizes * norm).tolist(), score.tolist()):
                yield *row[:3], train_tokens, *row[3:]

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return docs.sparkSession.createDataFrame(seated.mapPartitions(parts).partitionBy(layout.parts).mapPartitions(texts), schema, verifySchema=False)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` with a model learned from six sevenths of them."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    scored = learn_and_score(docs, remainder("doc_id", 7) != 2)
    return scored.select("doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
