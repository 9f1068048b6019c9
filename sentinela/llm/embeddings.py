"""Near-duplicate embeddings: all pairs whose cosine reaches a threshold, found tile by tile.

Vectors are turned so that their first coordinates carry the most variance.  The
leading coordinates place each vector in a cell of a grid as wide as two linked
unit vectors can lie apart, so links join neighbouring cells only.  Cells are cut
into tiles of bounded size and pairs of tiles are compared as single tasks.  There
the product of the leading coordinates is taken first; with the lengths of what
is left it bounds the cosine, and a pair whose bound is below the threshold is
dropped.  What remains is continued over the next coordinates, and the last few
pairs are checked on the vectors as given, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.operators.components import connected_components
from sentinela.session import checkpoint_root

#: Coordinates of the grid, and at most this many cells along each of them.
GRID = 3
TILE = 4096
STRIP = 512


def principal_axes(vectors: DataFrame, sample: int = 10_000) -> np.ndarray:
    """Orthonormal axes, most variance first, from at most ``sample`` unit vectors chosen by a hash.

    Any such axes give exact results; well-fitted ones stop comparisons sooner.
    """
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow().column(0).to_pylist()
    unit = np.array(rows, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    _, axes = np.linalg.eigh(np.cov(unit, rowvar=False).reshape(unit.shape[1], -1)) if len(unit) > 1 else (None, np.eye(unit.shape[1]))
    return axes[:, ::-1].copy()


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of ``vectors`` in double precision, divided by their lengths."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    whole = flat.flatten().to_numpy().astype(float).reshape(len(flat), -1)
    return whole / np.linalg.norm(whole, axis=1, keepdims=True)


def linked_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices (i, j) of all unit vectors with a cosine of ``least`` or more, in strips of ``left``."""
    size = axes.shape[0]
    cuts = sorted({0, min(16, size), min(32, size), size})
    a, b = left @ axes, right @ axes
    rest = lambda x: np.sqrt(np.maximum(0, np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1]))
    after = [(rest(a)[:, c], rest(b)[:, c]) if c < size else (np.zeros(len(a)), np.zeros(len(b))) for c in cuts]
    lead = cuts[1]
    a1, b1 = a[:, :lead].astype(np.float32), np.ascontiguousarray(b[:, :lead].T.astype(np.float32))
    ra, rb = (x.astype(np.float32) for x in after[1])
    for at in range(0, len(a), STRIP):
        bound = a1[at:at + STRIP] @ b1
        bound += np.outer(ra[at:at + STRIP], rb)
        flat = np.flatnonzero(bound >= np.float32(least - 1e-4))
        for part in np.array_split(flat, max(1, len(flat) // 500_000)):
            i, j = np.divmod(part, len(b))
            i += at
            done = np.einsum("ij,ij->i", a[i, :lead], b[j, :lead])
            for k in range(1, len(cuts) - 1):
                done += np.einsum("ij,ij->i", a[i, cuts[k]:cuts[k + 1]], b[j, cuts[k]:cuts[k + 1]])
                open_ = done + after[k + 1][0][i] * after[k + 1][1][j] >= least - 1e-9
                i, j, done = i[open_], j[open_], done[open_]
            exact = np.einsum("ij,ij->i", left[i], right[j]) >= least
            yield i[exact], j[exact]


def _join(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of every i and j; ``roots`` holds each member's smallest fellow."""
    while len(i):
        x, y = roots[i], roots[j]
        apart = x != y
        i, j, x, y = i[apart], j[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(roots, up := roots[roots]):
            roots[:] = up


def embedding_duplicates(embeddings: DataFrame, least: float = 0.95, tile: int = TILE) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``embeddings`` (vec_id, embedding).

    Rows whose cosine is ``least`` or more are linked; vectors of different
    lengths have none.  n_links counts the other rows a vector is linked to,
    component_id is the smallest vec_id reachable and kept marks the rows that are
    their own component_id.  Rows without vec_id and vectors that are null, empty,
    zero, or hold null or non-finite numbers link with nothing: n_links is 0 and
    component_id is their own vec_id.  Equal vectors are compared once, as one
    class.
    """
    checkpoint_root(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", (F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull()).alias("sound"))
    alone = rows.where(~F.col("sound")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    lengths = rows.where("sound").select(F.size("embedding").alias("n")).distinct().orderBy("n").collect()
    return reduce(DataFrame.unionByName, [*(_link(rows.where(F.col("sound") & (F.size("embedding") == r.n)), least, tile) for r in lengths), alone])


def _link(rows: DataFrame, least: float, tile: int) -> DataFrame:
    """The result of ``embedding_duplicates`` for ``rows`` whose vectors are sound and of one length."""
    digest = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    known = rows.select("vec_id", "embedding", digest.alias("digest"))
    classes = known.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("embedding").alias("vector")).checkpoint()

    axes = principal_axes(classes)
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9

    def place(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            lead = _unit(batch.column(2)) @ axes[:, :GRID] if len(batch) else np.zeros((0, GRID))
            lead = np.pad(lead, ((0, 0), (0, GRID - lead.shape[1])))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(np.floor(x / reach).astype(np.int32)) for x in lead.T)], ["id", "copies", "vector", *cell])

    cell = [f"c{i}" for i in range(GRID)]
    placed = classes.select("id", "copies", "vector").mapInArrow(place, f"id long, copies long, vector {dict(rows.dtypes)['embedding']}, " + ", ".join(f"{c} int" for c in cell)).checkpoint()
    cells = placed.groupBy(*cell).agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    near = F.explode(F.array(*(F.struct(*(F.lit(s // 3 ** i % 3 - 1).alias(c) for i, c in enumerate(cell))) for s in range(3 ** GRID))))
    cells = F.broadcast(cells)  # unit vectors span at most (2 / reach + 2) ** GRID cells
    met = (
        placed.alias("x").join(cells.alias("mine"), cell).select("x.*", "mine.tiles", near.alias("step"))
        .select("id", "copies", "vector", *cell, "tiles", *((F.col(c) + F.col(f"step.{c}")).alias(f"n{c}") for c in cell)).alias("x")
        .join(cells.toDF(*(f"n{c}" for c in cell), "others"), [f"n{c}" for c in cell])
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        .withColumn("own", F.struct(*cell, F.pmod(F.xxhash64("id"), "tiles").cast("int").alias("tile")))
        .withColumn("other", F.struct(*(F.col(f"n{c}").alias(c) for c in cell), "tile"))
        .select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") <= F.col("other")).alias("first"), "id", "copies", "vector")
    )

    def compare(found: pa.Table) -> pa.Table:
        ids, copies = found.column("id").to_numpy(), found.column("copies").to_numpy()
        first = found.column("first").to_numpy()
        same = found.column("low")[0] == found.column("high")[0]
        unit = _unit(found.column("vector"))
        a, b = np.flatnonzero(first), np.arange(len(ids)) if same else np.flatnonzero(~first)
        links, order = np.zeros(len(ids), np.int64), np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        roots = np.arange(len(ids))
        for i, j in linked_pairs(unit[a], unit[b], axes, least) if len(a) and len(b) else ():
            i, j = a[i], b[j]
            if same:
                i, j = i[i < j], j[i < j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            _join(roots, rank[i], rank[j])
        there = links > 0
        return pa.table({"id": ids[there], "links": links[there], "root": ids[order][roots[rank]][there]})

    found = met.groupBy("low", "high").applyInArrow(compare, "id long, links long, root long").checkpoint()
    joined = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = classes.select("digest", "id", "copies").join(totals, "id", "left").join(joined, "id", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return known.select("vec_id", "digest").join(labels, "digest").select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
