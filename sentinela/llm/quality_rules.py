"""Rule-based quality: text statistics, and likeness to trusted text by n-gram frequencies.

Words and marks are taken singly and in pairs and hashed into buckets.  Their
frequencies in trusted documents and in the raw corpus make two multinomial
distributions.  A document's likeness is the mean over its n-grams of the logarithm
of the ratio of both, so length doesn't matter.  Documents below a fixed likeness
fail; nothing is drawn at random.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 12
WINDOW = 8
PIECES = re.compile(rb"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+|[^\x00-\x20\x30-\x39A-Za-z\x7f-\xff]+")
SYMBOLS = b"#*$%&|<>"
MULTIPLIERS = np.random.default_rng(3).integers(1, 2**63, WINDOW, np.uint64) | np.uint64(1)


def buckets(text: str | None) -> np.ndarray:
    """The hashed single pieces and pairs of pieces of ``text``."""
    pieces = PIECES.findall((text or "").encode())
    single = np.fromiter(map(crc32, pieces), np.uint64, len(pieces))
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate([single % np.uint64(BUCKETS // 2), (pairs >> np.uint64(40)) % np.uint64(BUCKETS // 2) + np.uint64(BUCKETS // 2)]).astype(np.int64)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of eight words that occurs twice or more."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words)) + np.uint64(1)
    count = len(words) - WINDOW + 1
    windows = sum(ids[i:i + count] * MULTIPLIERS[i] for i in range(WINDOW))
    _, first, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[first] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(change)[:-1]))


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text``; zeros for null."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    joined = b"".join(words)
    return (
        len(words), len(joined.decode()), len(joined) - len(joined.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words))


def likeness_table(corpus: DataFrame, trusted: DataFrame, prior: float = 5.0, most_trusted: int = 100_000) -> np.ndarray:
    """The log ratio of each bucket's frequency in trusted documents to that in all of ``corpus`` (doc_id, text).

    ``trusted`` (doc_id) names the trusted ones; of more than ``most_trusted``, those with the
    smallest hashes of doc_id are taken.  Null ids name nothing and repeated ones count once.
    ``prior`` is how many n-grams spread like the corpus are added to each bucket on
    average, which draws rare buckets toward zero.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted)
    marked = corpus.select("doc_id", "text").join(F.broadcast(ids.withColumn("good", F.lit(True))), "doc_id", "left").select("text", F.col("good").isNotNull())

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in found:
            for text, good in zip(batch.column(0), batch.column(1)):
                one = np.bincount(buckets(text.as_py()), minlength=BUCKETS)
                counts[0] += one
                if good.as_py():
                    counts[1] += one
        there = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(there), *(pa.array(c[there]) for c in counts)], ["bucket", "n", "n_good"])

    rows = marked.mapInArrow(batches, "bucket long, n long, n_good long").groupBy("bucket").agg(F.sum("n"), F.sum("n_good")).toArrow()
    all_, good = np.zeros((2, BUCKETS))
    all_[rows.column(0).to_numpy()], good[rows.column(0).to_numpy()] = rows.column(1).to_numpy(), rows.column(2).to_numpy()
    base = (all_ + 1) / (all_ + 1).sum()
    extra = prior * BUCKETS * base
    return np.log((good + extra) / (good + extra).sum() / base)


def judge(docs: DataFrame, table: np.ndarray, least: float = -0.1, min_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Statistics, likeness and verdict of every row of ``docs``.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    likeness, base_failed (fewer than ``min_words`` words, or more than
    ``most_repeated`` percent repeated) and kept (not base_failed, and a likeness
    of ``least`` or more).  Null and empty texts have zeros and fail.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            texts = [t.as_py() for t in batch.column(1)]
            counted = np.array([statistics(t) for t in texts], np.int64).reshape(-1, 5)
            means = [float(shared.value[b].mean()) if len(b := buckets(t)) else 0.0 for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counted.T.copy()), pa.array(means, pa.float64())], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "likeness"]
    kind = "doc_id long, " + ", ".join(f"{n} long" for n in names[1:-1]) + ", likeness double"
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, kind).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("likeness") >= least))
