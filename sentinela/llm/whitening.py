"""Whitening of embeddings: their strongest uncorrelated directions, each scaled to variance one.

The covariance matrix is never decomposed itself.  Passes over the centred vectors
each sum a Gram matrix, take its Cholesky factor (with a small shift on the diagonal,
so that dependent dimensions do no harm) and divide the vectors by it through a
triangular solve, until they are orthonormal.  The product of the factors is the R of
a QR decomposition, and the singular vectors of R are the directions sought.

A pass moves one matrix as wide as a vector from each task; vectors stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.session import checkpoint_root

PASSES = 3
#: A direction with less than this share of all variance shows nothing but rounding errors.
LEAST_SHARE = 1e-20
WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """``sums`` of ``n`` distinct vectors, and for each component a column of ``weights`` and its share of the variance."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float


def fixed_point(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """vec_id and x, the entries of ``embedding`` as whole numbers of 1/``steps``, rounded down.

    Whole numbers make equal vectors comparable and sums exact.  Rows whose vector is
    null, empty, or holds null or non-finite entries are left out.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    return vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(vector, lambda c: F.floor(c * steps)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sum(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of the batches of ``vectors`` (x)."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = reduce(np.add, (part(_matrix(batch.column(0))) for batch in found if len(batch)), np.zeros((1, 1), int))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total.astype(kind)))], ["i", "row"])

    rows = vectors.select("x").mapInArrow(batches, f"i int, row array<{kind}>")
    cells = rows.select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros((cells["i"].max() + 1, cells["j"].max() + 1), kind)
    total[cells["i"], cells["j"]] = cells["v"]
    return total


def _factor(gram: np.ndarray) -> np.ndarray:
    """The upper triangular factor of ``gram``, shifted as little as lets it exist."""
    shift = 4 * np.finfo(float).eps * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def learn_whitening(distinct: DataFrame, components: int = 4) -> Whitening:
    """The first ``components`` of the vectors x of ``distinct``, all of one length, by falling variance.

    Components without any variance are left out, so fewer may come back.  Each
    has its largest weight positive, which makes signs the same in every run.
    """
    counted = _sum(distinct, lambda x: np.column_stack([np.ones(len(x), x.dtype), x]).sum(axis=0, keepdims=True), "long")[0]
    n, sums = int(counted[0]), counted[1:]
    centre, r = sums / n, np.eye(len(sums))
    for _ in range(PASSES):
        def gram(x: np.ndarray, r: np.ndarray = r) -> np.ndarray:
            q = np.linalg.solve(r.T, (x - centre).T)
            return q @ q.T

        total = _sum(distinct, gram, "double")
        if not total.any():
            return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
        r = _factor(total) @ r
    _, spread, axes = np.linalg.svd(r / np.sqrt(n))
    share = spread ** 2 / np.sum(spread ** 2)
    kept = np.flatnonzero(share > LEAST_SHARE)[:components]
    axes = axes[kept].T
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(len(kept))])
    weights = axes / spread[kept]

    def product(x: np.ndarray) -> np.ndarray:
        white = (x - centre) @ weights
        return white.T @ white

    error = np.abs(_sum(distinct, product, "double") / n - np.eye(len(kept))).max()
    return Whitening(n, sums, weights, share[kept], float(error))


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact squared distance of n times each vector from ``sums``."""
    widest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if widest ** 2 * len(sums) < 2 ** 63:
        return pa.array(((n * x - sums) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    apart = n * x.astype(object) - sums.astype(object)
    return pa.array([Decimal(int(v)) for v in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))


def _apply(vectors: DataFrame, model: Whitening) -> DataFrame:
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            if len(batch):
                x = _matrix(batch.column(1))
                white = (x - model.sums / model.n) @ model.weights
                yield pa.RecordBatch.from_arrays([batch.column(0), _deviations(x, model.n, model.sums), pa.array(list(white))], ["vec_id", "deviation", "white"])

    share = F.array(*map(F.lit, model.explained.tolist()))
    return vectors.mapInArrow(batches, "vec_id long, deviation decimal(38,0), white array<double>").select(
        "vec_id", "deviation", F.posexplode("white").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("k")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def whiten(embeddings: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Every vector of ``embeddings`` (vec_id, embedding) on its first ``components`` whitened components.

    Each distinct vector counts once in learning, so copies don't pull the components
    toward them.  One row per vector and component: vec_id, component (from 1), n
    (distinct vectors), deviation (squared distance of n times the vector from the sum of
    all, exact, in squared steps), whitened, explained (share of all variance) and
    identity_error (how far the whitened covariance is from the identity at most).

    Null, empty and non-finite vectors are left out; see ``fixed_point``.  Repeated rows
    and rows without vec_id all stay.  Vectors of different lengths have components of
    their own.  Where fewer directions vary, there are fewer components; a table of one
    distinct vector has none, and so gives no rows.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    vectors = fixed_point(embeddings, steps)
    distinct = vectors.select("x").distinct().checkpoint()
    lengths = distinct.select(F.size("x").alias("n")).distinct().orderBy("n").collect()
    whole = [(F.size("x") == r.n) for r in lengths]
    return reduce(DataFrame.unionByName, (_apply(vectors.where(w), learn_whitening(distinct.where(w), components)) for w in whole), spark.createDataFrame([], WHITENED))
