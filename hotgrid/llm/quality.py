"""Document quality from a byte-level convolutional network, written in numpy.

Bytes are embedded, and learned filters of six bytes run over the whole text.
Their highest answers are pooled over chunks that overlap, so each chunk is
described by the strongest match of every filter. A hidden layer judges each
chunk, its answers are pooled again over all chunks of the document, and one
logistic unit combines them into the probability of good quality.

The filters answer within cells of 96 bytes; a chunk is five cells and shares
its last one with the next chunk. Texts of any length are read in blocks of
cells, so memory is bounded while every byte counts.

Training takes a bounded sample of labelled rows (``TRAIN_ROWS``) and backpropagates through the
positions that won the pooling. Null and empty texts are scored as a chunk of blanks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.tables import read_columns
from hotgrid.llm.text_samples import labelled_sample, remainder

TRAIN_ROWS = 4_000
STEPS = 750
THRESHOLD = 0.3

EMBEDDING, WIDTH, FILTERS, HIDDEN = 8, 6, 32, 16
CELL = 16 * WIDTH
CHUNK_CELLS = 5
BLOCK_CELLS = 4096


def as_cells(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one stream of bytes, and the cell where each text begins.

    Each text follows a window of blanks, so no filter sees two texts at once,
    and fills whole cells.
    """
    parts, counts = [], []
    for text in texts:
        raw = b" " * WIDTH + (text or "").encode("utf-8", "surrogatepass")
        parts.append(raw.ljust(-(-len(raw) // CELL) * CELL))
        counts.append(len(parts[-1]) // CELL)
    return np.frombuffer(b"".join([*parts, b" " * WIDTH]), np.uint8), np.cumsum([0, *counts])


def chunk_bounds(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last cell (exclusive) of every chunk, and the first chunk of each text."""
    bounds, firsts = [], [0]
    for low, high in zip(cells[:-1].tolist(), cells[1:].tolist()):
        starts = np.arange(low, max(low + 1, high - 1), CHUNK_CELLS - 1)
        bounds.append(np.stack([starts, np.minimum(starts + CHUNK_CELLS, high)], 1))
        firsts.append(firsts[-1] + len(starts))
    return np.concatenate(bounds), np.array(firsts)


class ByteNetwork:
    """Weights by name: ``bytes``, ``filters``, ``hidden``, ``hidden_bias``, ``output``, ``output_bias``."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).standard_normal
        shapes = {"bytes": (256, EMBEDDING), "filters": (WIDTH * EMBEDDING, FILTERS), "hidden": (FILTERS, HIDDEN), "output": (HIDDEN,)}
        self.weights = {name: (draw(shape) / np.sqrt(shape[0] if name != "bytes" else 2)).astype(np.float32) for name, shape in shapes.items()}
        self.weights |= {"hidden_bias": np.zeros(HIDDEN, np.float32), "output_bias": np.zeros(1, np.float32)}

    def cell_maxima(self, stream: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Highest answer of each filter in each cell, and at which byte of the stream if ``where``."""
        count = (len(stream) - WIDTH) // CELL
        high, place = np.empty((count, FILTERS), np.float32), np.zeros((count, FILTERS), np.int64) if where else None
        for low in range(0, count, BLOCK_CELLS):
            cells = min(BLOCK_CELLS, count - low)
            embedded = self.weights["bytes"][stream[low * CELL : (low + cells) * CELL + WIDTH]]
            best = None
            for phase in range(WIDTH):
                windows = embedded[phase : phase + cells * CELL].reshape(-1, WIDTH * EMBEDDING)
                answers = (windows @ self.weights["filters"]).reshape(cells, -1, FILTERS)
                top = answers.max(1)
                if where:
                    at = answers.argmax(1) * WIDTH + phase + (low + np.arange(cells))[:, None] * CELL
                    place[low : low + cells] = at if best is None else np.where(top > best, at, place[low : low + cells])
                best = top if best is None else np.maximum(best, top)
            high[low : low + cells] = best
        return high, place

    def judge(self, maxima: np.ndarray, bounds: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pooled chunk answers, hidden answers of each chunk, and the probability for each text."""
        padded = np.concatenate([maxima, maxima[-1:]])
        chunks = np.maximum.reduceat(padded, bounds.ravel())[::2]
        hidden = np.maximum(chunks @ self.weights["hidden"] + self.weights["hidden_bias"], 0)
        pooled = np.maximum.reduceat(hidden, firsts[:-1])
        margin = pooled @ self.weights["output"] + self.weights["output_bias"]
        return chunks, hidden, 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        stream, cells = as_cells(texts)
        bounds, firsts = chunk_bounds(cells)
        return self.judge(self.cell_maxima(stream)[0], bounds, firsts)[2]

    def gradients(self, texts: list[str], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss, through the bytes, cells and chunks that won the pooling."""
        w = self.weights
        stream, cells = as_cells(texts)
        bounds, firsts = chunk_bounds(cells)
        maxima, place = self.cell_maxima(stream, where=True)
        chunks, hidden, score = self.judge(maxima, bounds, firsts)
        error = ((score - labels) / len(texts)).astype(np.float32)
        winner = np.stack([a + hidden[a:b].argmax(0) for a, b in zip(firsts[:-1], firsts[1:])])
        unit = np.broadcast_to(np.arange(HIDDEN), winner.shape)
        pooled = hidden[winner, unit]
        to_hidden = np.zeros_like(hidden)
        np.add.at(to_hidden, (winner, unit), error[:, None] * w["output"] * (pooled > 0))
        live = np.flatnonzero(to_hidden.any(1))
        to_chunk = to_hidden[live] @ w["hidden"].T
        cell = np.stack([a + maxima[a:b].argmax(0) for a, b in bounds[live]]) if len(live) else np.zeros((0, FILTERS), int)
        at = place[cell, np.arange(FILTERS)]
        seen = stream[at[..., None] + np.arange(WIDTH)]
        windows = w["bytes"][seen].reshape(len(live), FILTERS, -1)
        to_bytes = np.zeros_like(w["bytes"])
        np.add.at(to_bytes, seen, (to_chunk[..., None] * w["filters"].T).reshape(*seen.shape, EMBEDDING))
        return {
            "bytes": to_bytes,
            "filters": np.einsum("cf,cfk->kf", to_chunk, windows),
            "hidden": chunks.T @ to_hidden,
            "hidden_bias": to_hidden.sum(0),
            "output": error @ pooled,
            "output_bias": error.sum(keepdims=True),
        }


def train(texts: list[str], labels: np.ndarray, steps: int = STEPS, batch: int = 32, rate: float = 4e-3, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam; the order of the batches is fixed by ``seed``."""
    network, draw = ByteNetwork(seed), np.random.default_rng(seed)
    mean = {name: np.zeros_like(x) for name, x in network.weights.items()}
    square = {name: np.zeros_like(x) for name, x in network.weights.items()}
    order = draw.permutation(len(texts))
    for done in range(1, steps + 1 if texts else 1):
        rows, order = order[:batch], order[batch:] if len(order) > batch else draw.permutation(len(texts))
        for name, slope in network.gradients([texts[k] for k in rows], labels[rows]).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope**2 - square[name])
            step = mean[name] / (1 - 0.9**done) / (np.sqrt(square[name] / (1 - 0.99**done)) + 1e-8)
            network.weights[name] -= (rate * (1 - done / (steps + 1)) * step).astype(np.float32)
    return network


def _scores(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    """Scores of a batch, a few texts at a time."""
    return np.concatenate([network.score(texts.slice(low, 64).to_pylist()) for low in range(0, len(texts), 64)] or [np.zeros(0)])


def quality(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(shared.value, batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The documents that score ``threshold`` or more, all columns kept; a filter within the scan's tasks."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, batch.column(text_col)) >= threshold, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def trained_on(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """A network trained on ``labels.quality``, without the fifth of the ids that is held out."""
    sample = labelled_sample(docs, labels.where(remainder("doc_id", 5) != 0), "quality", TRAIN_ROWS)
    return train(sample.text.tolist(), sample.label.to_numpy())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``; a fifth of the ids is held out of training."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    network = trained_on(docs, read_columns(spark, folder, "labels", "doc_id", "quality"))
    return quality(docs, network).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
