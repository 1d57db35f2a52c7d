"""Quality scores from random-indexing word vectors and a small network.

Every word has a fixed random vector.  The vector that describes a word is the
sum of the random vectors of its neighbours in the whole corpus.  A document's
vectors are pooled, and a two-layer network with calibrated probabilities
scores the result.  Words share a fixed number of rows by hash, so the table
has the same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.samples import SAMPLE_ROWS, labelled_texts, sum_arrays
from cumulus.llm.texts import SIGNS, Hasher, slices, sums_by_text, utf8, word_bounds

ROWS = 1 << 13
SIZE = 32
_SLOTS = 16


def random_vectors() -> np.ndarray:
    """The fixed vector of every row: a few entries of 1 or -1."""
    return np.random.default_rng(11).choice([-1, 0, 0, 0, 1], (ROWS, SIZE)).astype(np.float32)


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of each word (or run of signs), and each text's range in them."""
    data, offsets = utf8(texts)
    starts, ends, ranges = word_bounds(data, offsets, SIGNS)
    rows = Hasher(data)(starts, ends) >> np.uint64(64 - 13) if len(starts) else np.zeros(0, np.uint64)
    return rows.astype(np.uint16), ranges


def add_neighbours(total: np.ndarray, counts: np.ndarray, rows: np.ndarray, ranges: np.ndarray, fixed: np.ndarray) -> None:
    """Add to each word's row the fixed vectors of the words beside it."""
    counts += np.bincount(rows, minlength=ROWS)
    together = np.ones(max(len(rows) - 1, 0), bool)
    edges = ranges[1:-1]
    together[edges[(edges > 0) & (edges < len(rows))] - 1] = False
    left, right = rows[:-1][together], rows[1:][together]
    for a, b in ((left, right), (right, left)):
        if len(a):
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
            first = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
            total[a[first]] += np.add.reduceat(fixed[b], first, axis=0)


def learn_vectors(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """One unit vector a row, weighted by the rarity of its words, from all documents."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fixed, total, counts = random_vectors(), np.zeros((ROWS, SIZE), np.float32), np.zeros(ROWS)
        for batch in slices(batches, "text"):
            add_neighbours(total, counts, *word_rows(batch.column("text")), fixed)
        if counts.any():
            parts = np.split(np.column_stack([total, counts]).astype(np.float32), _SLOTS)
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays(
                [pa.array([task] * _SLOTS, pa.int64()), pa.array(range(_SLOTS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["task", "slot", "data"],
            )

    parts = documents.select(F.col(text_column).alias("text")).mapInArrow(gather, "task long, slot int, data binary")
    table = sum_arrays(parts, "f4").reshape(-1, SIZE + 1)
    if not len(table):
        return np.zeros((ROWS, SIZE), np.float32)
    vectors, counts = table[:, :SIZE], table[:, SIZE]
    vectors = vectors - vectors.sum(axis=0) * (counts / counts.sum())[:, None]
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    return (vectors / np.sqrt(1 + 1000 * counts / counts.sum())[:, None]).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A document's mean vector and spread, its length, and how much its words repeat."""
    rows, ranges = word_rows(texts)
    sizes = np.diff(ranges)[:, None]
    found = vectors[rows]
    mean = sums_by_text(found, ranges) / np.maximum(sizes, 1)
    spread = np.sqrt(np.maximum(sums_by_text(found * found, ranges) / np.maximum(sizes, 1) - mean**2, 0))
    pairs = (np.repeat(np.arange(len(sizes)), sizes[:, 0]) << 13 | rows).astype(np.int64)
    distinct = np.bincount(np.unique(pairs) >> 13, minlength=len(sizes))[:, None]
    return np.hstack([mean, spread, np.log1p(sizes), distinct / np.maximum(np.minimum(sizes, ROWS), 1)]).astype(np.float32)


class Network(NamedTuple):
    """A two-layer network whose logits are divided by a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner = np.maximum((x - self.centre) / self.scale @ self.hidden + self.hidden_bias, 0)
        return inner @ self.out + self.out_bias

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, width: int = 48, epochs: int = 40) -> Network:
    """Train by Adam on nine tenths of the rows and calibrate on the rest."""
    rng = np.random.default_rng(5)
    centre, scale = (x.mean(axis=0), x.std(axis=0) + 1e-4) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    rate = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
    params = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], width)), np.zeros(width), np.zeros(width), np.array(np.log(rate / (1 - rate)))]
    order = rng.permutation(len(x))
    kept, train = order[: len(x) // 10], order[len(x) // 10 :]
    z = (x - centre) / scale
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for epoch in range(epochs):
        rng.shuffle(train)
        for at in range(0, len(train), 256):
            rows = train[at : at + 256]
            w1, b1, w2, b2 = params
            inner = np.maximum(z[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (inner > 0)
            slopes = [z[rows].T @ back + 1e-4 * w1, back.sum(axis=0), inner.T @ error + 1e-4 * w2, error.sum()]
            step += 1
            for p, g, m, v in zip(params, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (1 - epoch / epochs) * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model = Network(centre, scale, params[0], params[1], params[2], float(params[3]), 1.0)
    if len(kept):
        logits = model.logits(x[kept])
        loss = lambda t: np.logaddexp(0, np.where(y[kept] > 0.5, -1, 1) * logits / t).mean()
        model = model._replace(temperature=float(min(np.geomspace(0.25, 8, 60), key=loss)))
    return model


def score_quality(
    documents: DataFrame, labels: DataFrame, learn: Column | None = None, label: str = "quality", sample_rows: int = SAMPLE_ROWS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Add ``quality_score``, the probability that a document has label 1, to every row.

    Only the text is an input.  Word vectors come from all documents, the
    network from at most ``sample_rows`` labelled ones that meet ``learn``.
    Null and empty texts get the score of an empty text; without labels all
    scores are 0.5.  Repeated rows are scored alike, and a column that is
    already called ``quality_score`` is replaced.
    """
    vectors = learn_vectors(documents, text_column)
    spark = documents.sparkSession

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            pooled = pool(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in pooled], pa.binary()), batch.column("label")], ["x", "y"])

    shared = spark.sparkContext.broadcast(vectors)
    sample = labelled_texts(documents, labels, label, learn, sample_rows, id_column, text_column).mapInArrow(features, "x binary, y int").collect()
    sample.sort()  # the fit doesn't depend on the order in which tasks end
    x = np.frombuffer(b"".join(row[0] for row in sample), np.float32).reshape(-1, 2 * SIZE + 2).astype(float)
    model = fit_network(x, np.array([float(row[1] > 0) for row in sample]))

    names = [name for name in documents.columns if name != "quality_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            scores = model.scores(pool(batch.column(text_column), shared.value))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*names, "quality_score"])

    rows = documents.select(*names)
    return rows.mapInArrow(score, rows.withColumn("quality_score", F.lit(0.0)).schema)
