"""Packing tokenized documents into fixed-size training sequences by dynamic programming.

The documents of a partition, in their order, are one stream of tokens, each
document ended by the end token. The stream is cut into windows of at most
``capacity`` tokens. Cuts fall after documents or sentences; where neither
comes within half a window, a cut between any two tokens is allowed. Among all
such cuts the ones with the least total cost are chosen: one for each token of
padding, plus a penalty for cutting a document. A window whose length is a power
of two needs no padding. With positions b and the best cost c(i) of ending a
window at cut i, the next is

    c(j) = penalty(j) + capacity - b(j) + min(c(i) + b(i)),  b(j) - b(i) <= capacity

whose minimum slides along the stream in a monotone queue, or penalty(j) + c(i)
where b(j) - b(i) is a power of two. So the time is linear in the number of cuts. A task holds one block of its partition at a time: the
windows of a block are final but for the last, whose tokens open the next block.

A null or empty text is a document of the end token alone. Repeated rows and ids are
packed as often as they occur. Each token lies in exactly one piece.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hotgrid.llm.tables import read_columns

CAPACITY = 2048
END_TOKEN = 1
CUT_PENALTY = 4
# Tokens that a task holds before it packs them.
BLOCK_TOKENS = 1 << 20
# White space that the faster encoder still splits.
LONGEST_BLANK = 1000
TOKENIZER_FILE = "byte_bpe_50k.json"

# How byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts whose white space is all single characters; without looking ahead it is faster.
SINGLE_BLANKS_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|\s+", r"\s")


class Encoder:
    """A byte-level BPE vocabulary file in the format of the ``tokenizers`` library.

    The merges run in ``tiktoken``, which gives the same ids several times faster. Texts with special tokens, which it
    reads differently, or with runs of white space too long for it are left to ``tokenizers``.
    """

    def __init__(self, vocabulary: str):
        parts = json.loads(vocabulary)
        model = parts["model"]
        self._special = [token["content"] for token in parts["added_tokens"]]
        self._wide_blank, self._long_blank = re.compile(r"\s\s"), re.compile(rf"\s{{{LONGEST_BLANK}}}")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        # Vocabulary files write each byte as a printable character: itself, or one from 256 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["vocab"].items() if set(token) <= byte_of.keys() and rank < 256 + len(model["merges"])}
        self._encoding, self._single_blanks = (
            tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for pattern in (SPLIT_PATTERN, SINGLE_BLANKS_PATTERN)
        )
        self.ends_sentence = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            self.ends_sentence[rank] = token.strip()[-1:] in (b".", b"!", b"?") or b"\n" in token

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        wide = self._wide_blank.search(text)
        if any(token in text for token in self._special) or (wide and self._long_blank.search(text, wide.start())):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array((self._encoding if wide else self._single_blanks).encode_ordinary(text), np.uint32)


@lru_cache(maxsize=1)
def encoder_of(vocabulary: str) -> Encoder:
    """The encoder that the tasks of one Python worker share."""
    return Encoder(vocabulary)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, capacity: int) -> list[int]:
    """Indices of the cheapest cuts, the last place included; gaps between places are at most ``capacity``."""
    at, penalty = places.tolist(), penalties.tolist()
    best, before = [0.0] * len(at), [0] * len(at)
    # Windows that need no padding: those that end at cut j begin at the cuts starts[first[j] : first[j + 1]].
    ends, starts = [], []
    for length in (1 << k for k in range(capacity.bit_length())):
        start = np.minimum(np.searchsorted(places, places - length), len(places) - 1)
        ends.append(np.flatnonzero(places[start] == places - length))
        starts.append(start[ends[-1]])
    ends, starts = np.concatenate(ends), np.concatenate(starts)
    order = np.argsort(ends, kind="stable")
    starts, first = starts[order].tolist(), np.searchsorted(ends[order], np.arange(len(at) + 1)).tolist()
    queue = deque([(at[0], 0)])  # rising keys c(i) + b(i), with their cuts
    earliest = np.searchsorted(places, places - capacity).tolist()
    for j in range(1, len(at)):
        while queue[0][1] < earliest[j]:
            queue.popleft()
        key, cut = queue[0]
        cost = capacity - at[j] + key
        for i in starts[first[j] : first[j + 1]]:
            if best[i] < cost:
                cost, cut = best[i], i
        best[j], before[j] = cost + penalty[j], cut
        key = best[j] + at[j]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j)
        j = before[j]
    return cuts[::-1]


def cut_places(tokens: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, from 0 to its end, and what each cut costs."""
    allowed = np.zeros(len(tokens) + 1, bool)
    allowed[1:] = ends_sentence[tokens]
    allowed[document_ends] = True
    allowed[[0, -1]] = True
    places = np.flatnonzero(allowed)
    wide = np.flatnonzero(np.diff(places) > capacity // 2)
    if len(wide):
        places = np.union1d(places, np.concatenate([np.arange(places[k], places[k + 1]) for k in wide]))
    penalties = np.full(len(places), CUT_PENALTY)
    penalties[np.isin(places, document_ends)] = 0
    return places, penalties


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence, with its ids.

    Columns: the document's id, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``ids``, little-endian unsigned 32-bit numbers.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        ends_sentence = np.append(encoder.ends_sentence, np.zeros(1, bool))
        sequence = TaskContext.get().partitionId() << 40
        # Open documents as (id, tokens already packed, all tokens), and their tokens still to pack.
        ids, starts, tokens = [], [], []

        def packed(final: bool) -> pa.RecordBatch:
            nonlocal sequence, ids, starts, tokens
            stream = np.concatenate(tokens)
            left = np.array([len(t) for t in tokens])
            ends = np.cumsum(left)
            places, penalties = cut_places(np.minimum(stream, len(ends_sentence) - 1), ends, ends_sentence, capacity)
            cuts = places[choose_cuts(places, penalties, capacity)]
            if not final:
                cuts = cuts[:-1]
            done = cuts[-1] if len(cuts) else 0
            inner = ends[ends <= done]
            edges = np.union1d(np.append(cuts, 0), inner)
            a, b = edges[:-1], edges[1:]
            doc = np.searchsorted(ends, a, side="right")
            window = np.searchsorted(cuts, a, side="right")
            began = np.append(0, cuts)[window]
            first = ends[doc] - left[doc]
            raw = stream.astype("<u4").tobytes()
            whole = np.array([s + n for s, n in zip(starts, left)])
            batch = pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[k] for k in doc], id_arrow),
                    pa.array(np.array(starts)[doc] + a - first),
                    pa.array(b - a),
                    pa.array(whole[doc]),
                    pa.array(sequence + window),
                    pa.array(a - began),
                    pa.array([raw[4 * x : 4 * y] for x, y in zip(a.tolist(), b.tolist())], pa.binary()),
                ],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )
            sequence += len(cuts)
            keep = int(np.searchsorted(ends, done, side="right"))
            ids, starts, tokens = ids[keep:], starts[keep:], tokens[keep:]
            if tokens:
                skipped = int(done - (ends[keep] - left[keep]))
                starts[0], tokens[0] = starts[0] + skipped, tokens[0][skipped:]
            return batch

        held = 0
        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(key)
                starts.append(0)
                tokens.append(np.append(encoder.encode(text.as_py()), np.uint32(end_token)))
                held += len(tokens[-1])
                if held >= BLOCK_TOKENS:
                    yield packed(final=False)
                    held = sum(map(len, tokens))
        if tokens:
            yield packed(final=True)

    schema = f"id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return docs.select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file from ``folder``, by default the one $TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents`` into sequences of up to 2048 tokens; one row per piece, its ids as a checksum."""
    pieces = pack(read_columns(spark, folder, "documents", "doc_id", "text"), read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
