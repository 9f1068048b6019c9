"""Near-duplicate documents by SimHash fingerprints and a pigeonring search for close pairs.

A fingerprint has one bit per majority vote of its shingles' hashes.  Two
fingerprints that differ in at most ``d`` of 64 bits, cut into ``d + 1``
segments on a ring, have a segment from which every chain of ``l`` segments
differs in at most ``l * d / (d + 1)`` bits.  The first link of that chain is an
equal segment, which is a join key; the longer links discard most pairs before
the whole fingerprints are compared.

Where very many fingerprints share a segment, as they do once there are hundreds
of millions, the bits beside it are cut into ``d + 1`` segments again, and the
same search runs with both segments as the key.  Who still shares a key with many
others belongs to a large family of near copies, whose pairs would grow with the
square of the family.  There each fingerprint meets the others at the points one
bit away from it: two fingerprints are at most two bits apart exactly if they
share such a point, and a point has at most 65 fingerprints around it.  So all
links are found, and work stays in proportion to the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.operators.components import connected_components
from sentinela.session import checkpoint_root

BITS = 64
SEED = 42
VOTES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of ``text`` as an unsigned 64-bit number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    votes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(votes), VOTES_AT_ONCE):
        part = votes[at:at + VOTES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(votes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, signed 64-bit ``fingerprint`` and ``digest`` (a hash of the text) of every row of ``docs``."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            made = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), "<u8", len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view("<i8")), batch.column(2)], ["doc_id", "fingerprint", "digest"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(batches, "doc_id long, fingerprint long, digest long")


@dataclass(frozen=True)
class Ring:
    """The bits after the first ``kept`` ones, cut into ``parts`` segments on a ring."""

    kept: int
    parts: int

    def width(self, part: int) -> int:
        """Number of bits of a segment; numbers past the last go round the ring."""
        cut = lambda i: round((BITS - self.kept) * i / self.parts)
        return cut(part % self.parts + 1) - cut(part % self.parts)

    def turned(self, bits: Column, part: int) -> Column:
        """``bits`` with the ring turned until segment ``part`` follows the kept bits."""
        by, size = sum(self.width(i) for i in range(part)), BITS - self.kept
        if not by:
            return bits
        ones = F.lit((1 << size) - 1 if size < BITS else -1)
        rest = bits.bitwiseAND(ones)
        return bits.bitwiseAND(F.bitwise_not(ones)).bitwiseOR(F.shiftleft(rest, by).bitwiseAND(ones)).bitwiseOR(F.shiftrightunsigned(rest, size - by))

    def chained(self, differ: Column, part: int, max_distance: int) -> Column:
        """Whether every chain from ``part`` on keeps its share of the distance; ``differ`` is turned to it."""
        fits, reach = F.lit(True), self.kept
        for links in range(1, self.parts + 1):
            reach += self.width(part + links - 1)
            fits &= F.bit_count(F.shiftrightunsigned(differ, BITS - reach) if reach < BITS else differ) <= links * max_distance // self.parts
        return fits


def _search(rows: DataFrame, routes: list[tuple[Ring, int]], max_distance: int, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of ``rows`` that share a key and pass the chains, and the rows whose key more than ``crowd`` share.

    ``rows`` has id, route (which of ``routes``, a ring and its first segment) and
    turned; the key is the route with the bits up to the end of that segment.
    """
    head = F.coalesce(*(F.when(F.col("route") == i, F.shiftrightunsigned("turned", BITS - ring.kept - ring.width(part))) for i, (ring, part) in enumerate(routes)))
    rows = rows.withColumn("head", head).checkpoint()
    shared = rows.groupBy("route", "head").agg(F.count("*").alias("members")).where("members > 1")
    rows = rows.join(shared, ["route", "head"]).checkpoint()
    few = rows.where(F.col("members") <= crowd)
    differ = F.col("x.turned").bitwiseXOR(F.col("y.turned"))
    chained = F.coalesce(*(F.when(F.col("route") == i, ring.chained(differ, part, max_distance)) for i, (ring, part) in enumerate(routes)))
    pairs = few.alias("x").join(few.alias("y"), ["route", "head"]).where("x.id > y.id").where(chained).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    return pairs, rows.where(F.col("members") > crowd).select("id", "route", "turned")


def close_pairs(prints: DataFrame, max_distance: int = 2, crowd: int = 64) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (id, fingerprint; both unique) within ``max_distance`` bits.

    Every pair found is truly that close.  Where more than ``crowd`` fingerprints
    share two segments, a link may be stated through a third fingerprint's
    meeting point, so not every close pair is listed but all are connected.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    parts = max_distance + 1
    whole = Ring(0, parts)
    routes = [(whole, i) for i in range(parts)]
    deal = lambda bits, routes, first=0: F.explode(F.array(*(
        F.struct(F.lit(first + i).alias("route"), ring.turned(bits, part).alias("turned")) for i, (ring, part) in enumerate(routes)))).alias("at")
    pairs, many = _search(prints.select("id", deal(F.col("fingerprint"), routes)).select("id", "at.*"), routes, max_distance, crowd)

    finer = [(Ring(whole.width(i), parts), j) for i in range(parts) for j in range(parts)]
    again = reduce(DataFrame.unionByName, (
        many.where(F.col("route") == i).select("id", deal(F.col("turned"), finer[i * parts:(i + 1) * parts], i * parts)).select("id", "at.*") for i in range(parts)))
    more, many = _search(again, finer, max_distance, crowd)

    free = BITS - min(ring.kept + ring.width(part) for ring, part in finer)
    single = [F.lit((1 << b) - ((1 << BITS) if b == BITS - 1 else 0)) for b in range(free)]
    if max_distance == 2:
        points = [F.struct(F.lit(0).alias("bit"), F.col("turned").bitwiseXOR(one).alias("to")) for one in [F.lit(0), *single]]
    else:
        points = [F.struct(F.lit(b).alias("bit"), F.col("turned").bitwiseOR(one).alias("to")) for b, one in enumerate([F.lit(0), *single])]
    meet = (
        many.select("route", "id", F.explode(F.array(*points)).alias("point"))
        .groupBy("route", "point").agg(F.collect_list("id").alias("ids")).where("size(ids) > 1")
        .select(F.explode("ids").alias("a"), F.array_min("ids").alias("b")).where("a <> b")
    )
    return pairs.unionByName(more).unionByName(meet).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """doc_id, fingerprint, digest and ``first``, its group's smallest (doc_id, fingerprint), of every row of ``docs``.

    Groups are made of fingerprints, so different texts under one doc_id stay apart.
    """
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, shingle_words).checkpoint()
    classes = found.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).select(
        F.struct("doc_id", "fingerprint").alias("id"), "fingerprint").checkpoint()
    joined = connected_components(close_pairs(classes, max_distance))
    labels = classes.join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("first"))
    return found.join(labels, "fingerprint", "left")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; component_id is the smallest doc_id reachable, the document itself
    included.  Texts without words (null, empty, blank) have fingerprint zero and
    link like any other.  A row without doc_id gets its fingerprint but takes no
    part in links, and its component_id is null.  Repeated rows stay.
    """
    return _grouped(docs, shingle_words, max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("first.doc_id")).alias("component_id"),
    )


def keep_one_of_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near copies, one with the smallest doc_id; rows without doc_id stay."""
    found = _grouped(docs, shingle_words, max_distance)
    first = found.where("doc_id = first.doc_id and fingerprint = first.fingerprint").groupBy("first").agg(F.min("digest").alias("digest"))
    first = first.select(F.struct("first.doc_id", "digest").alias("key"))
    rows = docs.where("doc_id is not null").select(
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest")).alias("key"), F.struct("*").alias("row"))
    return rows.join(first, "key").dropDuplicates(["key"]).select("row.*").unionByName(docs.where("doc_id is null"))
