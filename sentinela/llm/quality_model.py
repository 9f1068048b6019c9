"""A quality classifier: a factorisation machine over hashed words, structure and metadata.

Each text becomes a sparse vector: its words by hash, weighted by their share of
the text, and one slot for each structure statistic and metadata field, by value
range.  The machine gives every slot a weight and a short vector; the interaction
of two slots is the product of their vectors.  The sum over all pairs equals half
the square of the sum less the sum of squares, so scoring takes time in proportion
to the number of slots present.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_SLOTS = 1 << 16
RANGES = 16
FACTORS = 8


def _structure(data: bytes, slots: np.ndarray) -> list[float]:
    """Shares, each from 0 to 1, that describe how a text is built."""
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size, words = max(1, len(data)), max(1, len(slots))
    letters = max(1, int(chars[65:91].sum() + chars[97:123].sum() + chars[128:].sum()))
    marks = int(chars[33:48].sum() + chars[58:65].sum() + chars[91:97].sum() + chars[123:127].sum())
    return [
        chars[65:91].sum() / letters,
        chars[48:58].sum() / size,
        marks / size,
        (marks - chars[[44, 46]].sum()) / size,
        len(np.unique(slots)) / words,
        np.count_nonzero(slots[1:] == slots[:-1]) / words,
        min(1.0, chars[10] / words),
        min(1.0, size / words / 20),
        min(1.0, words / 1000),
    ]


N_STRUCTURE = 9
SLOTS = WORD_SLOTS + (N_STRUCTURE + 1) * RANGES


def features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The slots that a text fills and their values.  Null texts count as empty."""
    data = (text or "").encode()
    words = data.split()
    hashed = np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_SLOTS
    slots, counts = np.unique(hashed, return_counts=True)
    shares = np.array(_structure(data, hashed))
    levels = np.minimum((np.sqrt(np.clip(shares, 0, 1)) * RANGES).astype(np.int64), RANGES - 1)
    length = min(RANGES - 1, int(n_chars or 0).bit_length())
    own = WORD_SLOTS + np.arange(N_STRUCTURE + 1) * RANGES + np.append(levels, length)
    return np.concatenate([slots, own]), np.concatenate([counts / max(1, len(words)), np.ones(len(own))])


@dataclass
class FactorisationMachine:
    """Bias, a weight for each slot and a vector for each slot."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, slots: np.ndarray, values: np.ndarray) -> float:
        """The score before the logistic function."""
        parts = self.vectors[slots] * values[:, None]
        total = parts.sum(axis=0)
        return float(self.bias + self.weights[slots] @ values + 0.5 * (total @ total - (parts * parts).sum()))

    def score(self, text: str | None, n_chars: int | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.raw(*features(text, n_chars)), -30, 30))))


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 6, rate: float = 0.05, seed: int = 0) -> FactorisationMachine:
    """Fit on (slots, values, label) by stochastic gradient descent with adaptive rates."""
    random = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(SLOTS), random.normal(0, 0.01, (SLOTS, FACTORS)))
    if not examples:
        return model
    share = np.clip(np.mean([y for *_, y in examples]), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    seen_w, seen_v = np.full(SLOTS, 1e-3), np.full((SLOTS, FACTORS), 1e-3)
    for _ in range(rounds):
        for i in random.permutation(len(examples)):
            slots, values, label = examples[i]
            error = 1 / (1 + np.exp(-np.clip(model.raw(slots, values), -30, 30))) - label
            vectors = model.vectors[slots]
            total = (vectors * values[:, None]).sum(axis=0)
            step_w = error * values
            step_v = error * values[:, None] * (total - vectors * values[:, None])
            seen_w[slots] += step_w ** 2
            seen_v[slots] += step_v ** 2
            model.weights[slots] -= rate * step_w / np.sqrt(seen_w[slots])
            model.vectors[slots] -= rate * step_v / np.sqrt(seen_v[slots])
            model.bias -= rate * 0.1 * error
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 8_000) -> FactorisationMachine:
    """Fit the machine on at most ``most_rows`` labelled rows of ``docs``, chosen by a hash of doc_id.

    ``labels`` has doc_id and quality (0 or 1); rows without either teach nothing
    and of repeated ones the largest quality counts.  Rows of ``docs`` that repeat a
    doc_id teach once, by the last of their texts in code-point order.
    """
    sample = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = docs.select("doc_id").join(sample, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            made = [features(t.as_py(), n.as_py()) for t, n in zip(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_arrays([
                pa.array([s.astype(np.int32) for s, _ in made], pa.list_(pa.int32())), pa.array([v.astype(np.float32) for _, v in made], pa.list_(pa.float32())), batch.column(2)],
                ["slots", "shares", "quality"])

    chosen = docs.join(F.broadcast(known), "doc_id").groupBy("doc_id").agg(
        F.max(F.struct("text", F.col("n_chars").cast("long").alias("n_chars"))).alias("row"), F.first("quality").cast("int").alias("quality"))
    rows = chosen.select("row.text", "row.n_chars", "quality").mapInArrow(
        batches, "slots array<int>, shares array<float>, quality int").toArrow()
    slots, shares, labels = (rows.column(c).combine_chunks() for c in range(3))
    examples = [(slots[i].values.to_numpy(), shares[i].values.to_numpy().astype(float), labels[i].as_py()) for i in range(len(rows))]
    return fit(sorted(examples, key=lambda x: (len(x[0]), x[0].tobytes(), x[2])))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row of ``docs``, from its text and n_chars.

    Null texts score as empty ones do; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            scores = [shared.value.score(t.as_py(), n.as_py()) for t, n in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.col("n_chars").cast("long")).mapInArrow(batches, "doc_id long, score double")
