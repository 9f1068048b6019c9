"""Finds passages of benchmark items in documents, by winnowed fingerprints.

Texts are compared by spans of ten words.  A span's fingerprint is the smallest hash of
the five-word runs in it, so that neighbouring spans mostly share theirs and only
changes are kept.  Equal spans have equal fingerprints wherever they stand; hence every
passage of ten words or more that a document shares with an item leaves one in common.
Fingerprints found among those of the benchmark are extended to the spans that have them,
and these are compared word by word.

The benchmark is cut into blocks small enough to send to every worker.  Documents are
read where they lie, once for each block, and most benchmarks fit into one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.session import checkpoint_root

SPAN = 10
WORDS = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
#: Benchmark spans in a block; a worker holds about 200 bytes for each.
BLOCK = 300_000
CHUNK = 500_000
FACTORS = np.random.default_rng(12).integers(1, 2**63, SPAN, np.uint64) | np.uint64(1)

SPANS = "array<struct<start:int,stop:int>>"
MARKED = f"doc_id long, text string, n_words long, spans {SPANS}, items array<string>"


def words(text: str | None) -> list[bytes]:
    """Runs of letters and digits, A-Z in lower case; all beyond ASCII counts as letters."""
    return WORDS.findall((text or "").encode().lower())


def fingerprints(numbers: np.ndarray, span: int) -> np.ndarray:
    """The smallest hash of the half-length runs in each span of ``span`` of the word ``numbers``."""
    run = (span + 1) // 2
    count = len(numbers) - span + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    starts = len(numbers) - run + 1
    hashes = sum(numbers[i:i + starts] * FACTORS[i] for i in range(run))
    hashes = (hashes ^ (hashes >> np.uint64(31))) * FACTORS[-1]
    least = hashes[:count].copy()
    for i in range(1, span - run + 1):
        np.minimum(least, hashes[i:i + count], out=least)
    return least


@dataclass(frozen=True)
class Index:
    """A block of the benchmark: numbers of its words, its fingerprints by span length, and the items of its spans."""

    numbers: dict[bytes, int]
    prints: dict[int, np.ndarray]
    items: dict[bytes, list[str]]

    def matches(self, found: np.ndarray) -> Iterator[tuple[int, int, list[str]]]:
        """(start, stop, items) of each benchmark span in the word numbers ``found``; words it doesn't know are 0."""
        for span, known in self.prints.items():
            prints = fingerprints(found, span)
            if len(prints):
                changes = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
                lengths = np.diff(np.append(changes, len(prints)))
                for start in np.flatnonzero(np.repeat(np.isin(prints[changes], known), lengths)).tolist():
                    items = self.items.get(found[start:start + span].tobytes())
                    if items is not None:
                        yield start, start + span, items


def item_spans(benchmark: DataFrame) -> DataFrame:
    """item and span (its words, space-joined) of every ten-word span of ``benchmark`` (item_id, text).

    An item of fewer words is one span; one without words has none.
    """

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                all_ = words(text.as_py())
                spans = {b" ".join(all_[i:i + SPAN]) for i in range(max(1, len(all_) - SPAN + 1))} - {b""}
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(spans), pa.string()), pa.array(list(spans), pa.binary())], ["item", "span"])

    return benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(batches, "item string, span binary")


def build_index(spans: DataFrame) -> Index:
    """The index of ``spans`` (item, span), which must fit into a worker."""
    numbers: dict[bytes, int] = {}
    items: dict[bytes, list[str]] = defaultdict(list)
    prints: dict[int, set[int]] = defaultdict(set)
    for item, span in zip(*(column.to_pylist() for column in spans.select("item", "span").toArrow().columns)):
        known = np.array([numbers.setdefault(word, len(numbers) + 1) for word in span.split(b" ")], np.uint64)
        if known.tobytes() not in items:
            prints[len(known)].add(int(fingerprints(known, len(known))[0]))
        items[known.tobytes()].extend([] if item is None else [item])
    return Index(numbers, {n: np.array(sorted(p), np.uint64) for n, p in prints.items()}, dict(items))


def _marker(index: Callable[[], Index], last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def mark(rows: list[dict], numbers: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(n) + 1 for n in numbers])
        starts = np.cumsum(sizes) - sizes
        joined = np.concatenate([x for n in numbers for x in (n, np.zeros(1, np.uint64))])
        hit, named = np.zeros(len(joined) + 1, bool), defaultdict(set)
        for start, stop, items in index().matches(joined):
            hit[start:stop] = True
            named[int(np.searchsorted(starts, start, "right")) - 1].update(items)
        for i, row in enumerate(rows):
            mine = hit[starts[i]:starts[i] + sizes[i]]
            row["n_words"] = len(mine) - 1
            if last:
                row["text"] = None
            if i in named or mine.any():
                for old in row["spans"]:
                    mine[old["start"]:old["stop"]] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[False], mine]).astype(np.int8)))
                row["spans"] = [{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()]
                row["items"] = sorted(named[i].union(row["items"]))
        return pa.RecordBatch.from_pylist(rows, SCHEMA)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = index().numbers.get
        for batch in found:
            rows, numbers, size = [], [], 0
            for row in batch.to_pylist():
                all_ = words(row["text"])
                rows.append(row)
                numbers.append(np.fromiter(map(number, all_, repeat(0)), np.uint64, len(all_)))
                size += len(all_)
                if size >= CHUNK:
                    yield mark(rows, numbers)
                    rows, numbers, size = [], [], 0
            if rows:
                yield mark(rows, numbers)

    return batches


SCHEMA = pa.schema({
    "doc_id": pa.int64(), "text": pa.string(), "n_words": pa.int64(),
    "spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})), "items": pa.list_(pa.string())})


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, block: int = BLOCK) -> DataFrame:
    """Where every row of ``docs`` (doc_id, text) repeats ten words or more of an item of ``benchmark`` (item_id, text).

    Columns: doc_id, n_words, n_hit (words inside any shared span), spans (start and stop
    of each run of such words, counted in words) and items (ids of the items met, sorted
    as strings).  Items of fewer than ten words are found as a whole.

    Null and empty texts have no words and meet nothing.  Repeated rows are judged alike
    and all stay, with or without doc_id.  An item without item_id marks words but isn't
    named, and rows that share an item_id count as one item.  A benchmark of more than ``block``
    spans is taken in several blocks.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    spans = item_spans(benchmark).checkpoint()
    blocks = max(1, -(-spans.count() // block))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for i in range(blocks):
        index = spark.sparkContext.broadcast(build_index(spans.where(F.pmod(F.xxhash64("span"), F.lit(blocks)) == i)))
        last = i == blocks - 1
        rows = rows.mapInArrow(_marker(lambda index=index: index.value, last), MARKED)
        rows = rows if last else rows.checkpoint()
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    return rows.select("doc_id", "n_words", hits.alias("n_hit"), "spans", "items")
