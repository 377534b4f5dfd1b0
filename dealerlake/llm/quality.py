"""Quality classifier on supervised subword embeddings.

Every word, pair of words and short run of characters has a learned vector,
found by its hash.  A document is the mean of its vectors, and a softmax over
two classes reads the quality from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.bytetext import NOT_SPACE, mixed, span_hashes, text_blocks, word_spans
from dealerlake.llm.storage import stored

BUCKETS = 1 << 16
CHARACTERS = (3, 5)


@dataclass
class QualityModel:
    """Vectors of all buckets, and the weights and bias of both classes."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def evidence(self) -> tuple[np.ndarray, float]:
        """What each bucket adds to the log odds of class 1, and the constant.

        The softmax sees only the mean vector's product with its weights, so each vector's product can be taken beforehand.
        """
        return (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float64), float(self.bias[1] - self.bias[0])


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of words, pairs of words and runs of bytes of a block, kind by kind, and where each text's end.

    White space separates words; runs stay within one text.
    """
    starts, ends, n = word_spans(data, offsets, NOT_SPACE)
    words = span_hashes(data, starts, ends)
    stops = np.cumsum(n)
    yield (words % BUCKETS).astype(np.int64), stops
    if len(words):
        pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
        within = np.ones(len(pairs), bool)
        within[stops[(stops > 0) & (stops < len(words))] - 1] = False
        yield (pairs[within] % BUCKETS).astype(np.int64), np.cumsum(np.maximum(n - 1, 0))
    for length in CHARACTERS:
        n = np.maximum(np.diff(offsets) - length + 1, 0)
        starts = np.arange(max(0, len(data) - length + 1))
        runs = span_hashes(data, starts, starts + length) if len(starts) else np.zeros(0, np.uint64)
        inside = np.ones(len(runs) + 1, np.int8)
        for back in range(1, length):
            at = offsets[1:-1] - back
            inside[at[(at >= 0) & (at < len(runs))]] = 0
        yield (runs[inside[:-1] > 0] % BUCKETS).astype(np.int64), np.cumsum(n)


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(label, buckets, shares): the distinct buckets of each labelled text and how much of the text each makes up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in text_blocks(batch.column(1)):
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]), lo):
                    found, n = np.unique(np.concatenate([f for f, _ in features(data[a:b], np.array([0, b - a]))]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[i : i + 1], pa.array([found.astype(np.uint32).tobytes()], pa.binary()), pa.array([(n / max(1, n.sum())).astype(np.float32).tobytes()], pa.binary())],
                        ["label", "buckets", "shares"],
                    )

    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text")).join(F.broadcast(labels), "id")
    return texts.select("label", "text").mapInArrow(count, "label int, buckets binary, shares binary")


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], dimensions: int = 8, epochs: int = 8, rate: float = 0.5) -> QualityModel:
    """Stochastic gradient descent over documents in a fixed random order."""
    rng = np.random.default_rng(7)
    model = QualityModel(rng.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions)).astype(np.float32), np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32))
    steps = epochs * len(rows)
    for step, i in enumerate(np.concatenate([rng.permutation(len(rows)) for _ in range(epochs)]) if rows else ()):
        label, buckets, shares = rows[i]
        mean = shares @ model.vectors[buckets]
        odds = mean @ model.weights + model.bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[label] -= 1
        error *= -rate * (1 - step / steps)
        to_vectors = model.weights @ error
        model.weights += np.outer(mean, error)
        model.bias += 0.1 * error
        # A bucket's share of a long text is tiny; scaled by the number of buckets, texts of any length teach equally.
        model.vectors[buckets] += np.outer(shares * np.float32(min(len(buckets), 1000)), to_vectors)
    return model


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> QualityModel:
    """A model from at most ``max_documents`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``id`` and ``label`` (0 or 1); rows without either are ignored, and the lowest label counts where an id has several.
    The bound keeps the driver's memory constant; without labels every score is 0.5.
    """
    chosen = (
        labels.where("id is not null and label in (0, 1)").groupBy("id").agg(F.min("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(max_documents)
    )
    rows = stored(training_rows(docs, chosen), "training-rows").toLocalIterator()
    rows = sorted((r.label, bytes(r.buckets), bytes(r.shares)) for r in rows if r.buckets)
    return train([(y, np.frombuffer(b, np.uint32), np.frombuffer(s, np.float32)) for y, b, s in rows])


def scores(texts: pa.Array, adds: np.ndarray, constant: float) -> np.ndarray:
    """Probability of class 1 of each text."""
    odds = np.full(len(texts), constant)
    for lo, hi, data, offsets in text_blocks(texts):
        total, count = np.zeros(hi - lo), np.zeros(hi - lo)
        for found, stops in features(data, offsets):
            total += np.diff(np.append(0, np.cumsum(adds[found]))[np.append(0, stops)])
            count += np.diff(stops, prepend=0)
        odds[lo:hi] += total / np.maximum(count, 1)
    return 1 / (1 + np.exp(-odds))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score): how likely each whole text is of class 1.

    A null or empty text has no features and gets the score of the constant alone.
    """
    evidence = docs.sparkSession.sparkContext.broadcast(model.evidence())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1), *evidence.value))], ["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(scan, "id long, score double")


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, unchanged; nothing is shuffled."""
    evidence, at = docs.sparkSession.sparkContext.broadcast(model.evidence()), docs.columns.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column(at), *evidence.value) >= least))

    return docs.mapInArrow(scan, docs.schema)
