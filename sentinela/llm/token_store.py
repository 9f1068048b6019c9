"""Token ids on disk: concatenated ids with Elias-Fano coded document boundaries.

A store is a Parquet folder with one row per segment, so it works on any storage
that Spark writes to.  A segment's ``payload`` is a binary block:

    bytes 0-3    "TOK1"
    bytes 4-23   five unsigned 32-bit integers: documents, ids, bytes per id,
                 low bits per boundary, bytes of the high part
    then         positions of every 64th set bit of the high part (32 bits each)
    then         high part, low part, ids

Boundary i is where document i ends, counted in ids.  Its low bits stand side by
side in the low part; the rest is the number of zeros before the i-th set bit of
the high part.  That takes about two bits more than the low bits for each
document, and the sampled positions find any boundary in constant time.  All
numbers are little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sentinela.llm.bpe import ROWS, tokenizer_json, word_encoder
from sentinela.llm.text import broadcast_if_small

MAGIC = b"TOK1"
SAMPLE = 64
SEGMENT_IDS = 1 << 20
STORE = "part long, first long, n_ids long, doc_ids array<bigint>, payload binary"


class Boundaries:
    """Elias-Fano coded, never-falling document ends."""

    def __init__(self, count: int, low_bits: int, samples: np.ndarray, high: np.ndarray, low: np.ndarray):
        self.count, self.low_bits, self.samples, self.high, self.low = count, low_bits, samples, high, low

    @classmethod
    def of(cls, ends: np.ndarray) -> Boundaries:
        ends = np.asarray(ends, np.int64)
        count = len(ends)
        low_bits = max(0, int(ends[-1] // count).bit_length() - 1) if count else 0
        ones = (ends >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        low = (ends[:, None] >> np.arange(low_bits)) & 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        return cls(count, low_bits, ones[::SAMPLE].astype("<u4"), pack(high), pack(low))

    def _low(self, i: int) -> int:
        at = i * self.low_bits
        first, last = at // 8, (at + self.low_bits + 7) // 8
        return (int.from_bytes(self.low[first:last].tobytes(), "little") >> at % 8) & ((1 << self.low_bits) - 1)

    def select(self, i: int) -> int:
        """Where document ``i`` ends, reading a few bytes only."""
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        bits = int(self.high[byte]) >> (at % 8) << (at % 8)
        while left >= bits.bit_count():
            left -= bits.bit_count()
            byte += 1
            bits = int(self.high[byte])
        for _ in range(left):
            bits &= bits - 1
        one = byte * 8 + (bits & -bits).bit_length() - 1
        return (one - i) << self.low_bits | self._low(i)

    def all(self) -> np.ndarray:
        """Every document's end."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, bitorder="little", count=self.count * self.low_bits).reshape(self.count, self.low_bits)
        return (ones - np.arange(self.count) << self.low_bits) + bits @ (1 << np.arange(self.low_bits))


def pack_segment(documents: list[bytes]) -> bytes:
    """The binary block of ``documents``, each given by its ids as 32-bit integers."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    ends = Boundaries.of(np.cumsum([len(x) // 4 for x in documents]))
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    head = MAGIC + struct.pack("<5I", len(documents), len(ids), width, ends.low_bits, len(ends.high))
    return b"".join([head, ends.samples.tobytes(), ends.high.tobytes(), ends.low.tobytes(), ids.astype(f"<u{width}").tobytes()])


def open_segment(payload: bytes) -> tuple[Boundaries, np.ndarray]:
    """The boundaries and all ids of a binary block."""
    if payload[:4] != MAGIC:
        raise ValueError("not a token segment")
    count, n_ids, width, low_bits, n_high = struct.unpack_from("<5I", payload, 4)
    at, parts = 24, []
    for kind, size in (("<u4", -(-count // SAMPLE)), ("u1", n_high), ("u1", -(-count * low_bits // 8)), (f"<u{width}", n_ids)):
        parts.append(np.frombuffer(payload, kind, size, at))
        at += parts[-1].nbytes
    return Boundaries(count, low_bits, *parts[:3]), parts[3]


def write_tokens(docs: DataFrame, path: str, end_id: int = 1, tokenizer: str | None = None) -> None:
    """Encode every text of ``docs``, append ``end_id`` to each and store the ids at ``path``.

    Documents lie in ascending doc_id order, null first; rows that share a doc_id
    lie side by side in the order of a hash of their texts.  Null texts count as
    empty.  A segment holds about a million ids and at least one whole document.
    """
    json = tokenizer_json(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def segments(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = word_encoder(json), TaskContext.get().partitionId(), 0
        names, texts, held = [], [], 0

        def packed() -> pa.RecordBatch:
            columns = [[part], [first], [held], [names], [pack_segment(texts)]]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "first", "n_ids", "doc_ids", "payload"])

        for batch in found:
            for name, text in zip(batch.column(0), batch.column(1)):
                names.append(name.as_py())
                texts.append(encoder.encode(text.as_py() or "") + end)
                held += len(texts[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield packed()
                    names, texts, first, held = [], [], first + held, 0
        if names:
            yield packed()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        segments, STORE).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the store at ``path``: doc_id, start and ``ids``.

    start counts the ids of all documents before it; ids is binary, 32 bits each.
    """
    store = spark.read.schema(STORE).parquet(path)
    sizes = store.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = broadcast_if_small(sizes.select("part", before.alias("base")))

    def documents(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for row in range(len(batch)):
                base, names, payload = (batch.column(c)[row] for c in range(3))
                bounds, ids = open_segment(payload.as_py())
                ends = np.concatenate([[0], bounds.all()])
                offsets = pa.array((ends * 4).astype(np.int32))
                texts = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets.buffers()[1], pa.py_buffer(ids.astype("<u4").tobytes())])
                whole = pa.RecordBatch.from_arrays([names.values, pa.array(ends[:-1] + base.as_py()), texts], ["doc_id", "start", "ids"])
                for at in range(0, len(whole), ROWS):
                    yield whole.slice(at, ROWS)

    return store.join(bases, "part").select((F.col("base") + F.col("first")).alias("base"), "doc_ids", "payload").mapInArrow(
        documents, "doc_id long, start long, ids binary")
