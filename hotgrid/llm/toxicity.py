"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A text is lower-cased (A-Z) and read as bytes, with every character that is
neither a letter nor a digit as one blank. Its n-grams are hashed; a feature is the presence of
an n-gram, so one insult counts the same in a short and in a long document.
For each n-gram the ratio of its smoothed document frequencies in toxic and in
other training texts gives a log-count ratio r. N-grams whose frequencies
differ clearly between the labels become features with the value r, and a
logistic regression is trained on them. Scoring looks up all n-grams of the
whole text in one table of weights.

Training takes a bounded sample of labelled rows (``TRAIN_ROWS``); everything
else runs in the tasks of the scan, without a shuffle. Null and empty texts
have no n-grams and get the score of the intercept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.tables import read_columns
from hotgrid.llm.text_samples import labelled_sample, remainder

TRAIN_ROWS = 8_000
NGRAMS = (4, 5, 6)
TABLE_BITS = 21
# How many standard errors apart an n-gram's frequencies must be to become a feature.
CLEAR = 5.0
SMOOTHING = 0.5
THRESHOLD = 0.7

LETTERS = np.frombuffer(bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(), np.uint8)


def ngram_slots(text: str | None, sizes: tuple[int, ...] = NGRAMS) -> np.ndarray:
    """Hash slots of all n-grams of a text, with repeats."""
    raw = LETTERS[np.frombuffer(f" {text or ''} ".encode("utf-8", "surrogatepass"), np.uint8)].astype(np.uint32)
    slots, value = [], np.zeros(len(raw), np.uint32)
    for size in range(1, max(sizes) + 1):
        if size > len(raw):
            break
        value = value[: len(raw) - size + 1] * np.uint32(0x01000193) + raw[size - 1 :] + np.uint32(size == 1)
        if size in sizes:
            slots.append((value * np.uint32(0x9E3779B1) + np.uint32(size * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(32 - TABLE_BITS))
    return np.concatenate(slots) if slots else np.zeros(0, np.uint32)


@dataclass
class NgramModel:
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        slots = ngram_slots(text)
        slots = np.unique(slots[self.weights[slots] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[slots].sum(dtype=np.float64), -30, 30))))


def train(texts: list[str], labels: np.ndarray, steps: int = 800, decay: float = 1e-3) -> NgramModel:
    """Fit the classifier; with a single label present it always answers that label's share."""
    size, positive = 1 << TABLE_BITS, labels == 1
    n1, n0 = int(positive.sum()), int((~positive).sum())
    weights = np.zeros(size, np.float32)
    if not n1 or not n0:
        return NgramModel(weights, float(np.log((n1 + 0.5) / (n0 + 0.5))))
    toxic, clean = np.zeros(size), np.zeros(size)
    for text, label in zip(texts, positive):
        (toxic if label else clean)[np.unique(ngram_slots(text))] += 1
    p, q = (toxic + SMOOTHING) / (n1 + 2 * SMOOTHING), (clean + SMOOTHING) / (n0 + 2 * SMOOTHING)
    ratio = np.log(p / (1 - p)) - np.log(q / (1 - q))
    pooled = (toxic + clean + SMOOTHING) / (n1 + n0 + 2 * SMOOTHING)
    apart = np.abs(p - q) / np.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n0))
    features = np.flatnonzero(apart > CLEAR)
    if not len(features):
        return NgramModel(weights, float(np.log((n1 + 0.5) / (n0 + 0.5))))
    place = np.full(size, -1, np.int32)
    place[features] = np.arange(len(features))
    rows, columns = [], []
    for row, text in enumerate(texts):
        found = place[np.unique(ngram_slots(text))]
        found = found[found >= 0]
        rows.append(np.full(len(found), row, np.int32))
        columns.append(found)
    row, column = np.concatenate(rows), np.concatenate(columns)
    value, target = ratio[features][column], positive.astype(float)
    # Logistic regression by gradient descent with momentum; both labels weigh the same.
    share = np.where(positive, 0.5 / n1, 0.5 / n0)
    reach = (np.bincount(row, value**2, len(texts))).max()
    beta, velocity, bias, bias_velocity = np.zeros(len(features)), np.zeros(len(features)), 0.0, 0.0
    rate = 4 / (reach + 1)
    for _ in range(steps):
        margin = np.bincount(row, value * beta[column], len(texts)) + bias
        error = share * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target)
        velocity = 0.98 * velocity - rate * (np.bincount(column, value * error[row], len(features)) + decay * beta / len(features))
        bias_velocity = 0.98 * bias_velocity - rate * error.sum()
        beta, bias = beta + velocity, bias + bias_velocity
    weights[features] = beta * ratio[features]
    return NgramModel(weights, float(bias))


def toxicity(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability that it is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(text.as_py()) for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``; a third of the ids is held out of training."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    labels = read_columns(spark, folder, "labels", "doc_id", "toxic").where(remainder("doc_id", 3) != 1)
    sample = labelled_sample(docs, labels, "toxic", TRAIN_ROWS)
    model = train(sample.text.tolist(), sample.label.to_numpy())
    return toxicity(docs, model).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
