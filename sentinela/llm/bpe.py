"""BPE encoding and decoding of whole documents, encoding repeated content once.

Texts are cut where a rolling hash of the last 16 bytes has its low bits zero, so
equal passages are cut alike wherever they stand.  A task encodes each distinct
chunk once and takes it from memory in every later document.  A cut may fall
inside a word, where the ids on its two sides need not be those of the whole text.
So a chunk keeps ids only from its first to its last space, where the encodings of
both sides are known to agree; the piece between two such places is put together
again and encoded anew.

This holds for tokenizers that drop white space and never join across it, which is
tested when one is loaded.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Rows and bytes handled at a time within an Arrow batch.
ROWS = 256


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, remembering every word it has met."""

    #: Plain words: letters whose lower case and composed form are single letters, then ASCII punctuation.
    PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
    PROBES = ("Éa tion,", "It's  3x\tnaïve.\n(Straße)", "b́ A<|endoftext|>b ** ?!")

    def __init__(self, json: str, most_words: int = 500_000):
        self.library = Tokenizer.from_str(json)
        self.library.no_truncation()
        self.library.no_padding()
        self.words: dict[str, bytes] = {"": b""}
        self.most = most_words
        self.numbers = [struct.pack("<I", i) for i in range(self.library.get_vocab_size())]
        self.letters = self._byte_letters()
        self.direct = self.letters is not None and all(
            self._plain(w.lower()) == self._whole(w) for w in ("tion", "Straße", "Été", "ÀÖØöøÿ", "Wherever"))
        for probe in self.PROBES:
            if self.encode(probe) != self._whole(probe):
                raise ValueError("the tokenizer keeps white space or joins across it")

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _byte_letters(self) -> dict[int, str] | None:
        """How the tokenizer writes each letter's bytes, if it splits text into single bytes."""
        split = self.library.pre_tokenizer
        found = {}
        for x in map(chr, [*range(97, 123), *range(0xDF, 0xF7), *range(0xF8, 0x100)]):
            pieces = split.pre_tokenize_str(x) if split else []
            if len(pieces) != 1:
                return None
            found[ord(x)] = pieces[0][0]
        return found

    def _plain(self, letters: str) -> bytes:
        one = self.numbers
        return b"".join([one[t.id] for t in self.library.model.tokenize(letters.translate(self.letters))])

    def _learn(self, words: set[str]) -> None:
        known, rest = self.words, []
        for word in words:
            plain = self.direct and self.PLAIN.fullmatch(word)
            if not plain:
                rest.append(word)
                continue
            letters, marks = plain.groups()
            letters = letters.lower()
            ids = known.get(letters)
            if ids is None:
                ids = known[letters] = self._plain(letters)
            if marks:
                if marks not in known:
                    known[marks] = self._whole(marks)
                ids += known[marks]
            known[word] = ids
        for word, one in zip(rest, self.library.encode_batch_fast(rest, add_special_tokens=False)):
            known[word] = np.array(one.ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.words)
        if new:
            if len(self.words) + len(new) > self.most:
                self.words, new = {"": b""}, set(words)
            self._learn(new)
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def word_encoder(json: str) -> WordEncoder:
    """One encoder for each tokenizer and Python process, kept from task to task."""
    return WordEncoder(json)


class ChunkEncoder:
    """Encodes texts through content-defined chunks, each distinct chunk once while it is remembered."""

    GEAR = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)
    EVERY = 1024

    def __init__(self, words: WordEncoder, most_bytes: int = 48_000_000):
        self.encoder = words
        self.most = most_bytes
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        self.held = 0

    def cuts(self, text: bytes) -> list[int]:
        """Where chunks end: positions that depend on the 16 bytes before them only."""
        rolling = self.GEAR[np.frombuffer(text, np.uint8)]
        for width in (1, 2, 4, 8):
            before = rolling[:-width] << np.uint32(width)
            rolling[width:] += before
        return [*(np.flatnonzero(rolling[:-1] >> np.uint32(22) == 0) + 1).tolist(), len(text)]

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """Bytes before the first space, ids between the first and the last, bytes after it; None without a space."""
        key = xxhash.xxh3_128_digest(chunk)
        if key not in self.chunks:
            first, last = chunk.find(b" "), chunk.rfind(b" ")
            found = None if first < 0 else (chunk[:first], self.encoder.encode(chunk[first:last].decode()), chunk[last + 1:])
            self.held += 200 + (len(found[1]) if found else 0)
            if self.held > self.most:
                self.chunks, self.held = {}, 0
            self.chunks[key] = found
            return found
        return self.chunks[key]

    def encode(self, text: str) -> bytes:
        data = text.encode().replace(b"\n", b" ")
        ids, joint, start = [], [], 0
        for end in self.cuts(data) if data else ():
            chunk = data[start:end]
            start = end
            parts = self._chunk(chunk)
            if parts is None:
                joint.append(chunk)
                continue
            joint.append(parts[0])
            ids += [self.encoder.encode(b"".join(joint).decode()), parts[1]]
            joint = [parts[2]]
        ids.append(self.encoder.encode(b"".join(joint).decode()))
        return b"".join(ids)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id and ``ids`` (array of token ids) of every row of ``docs``.

    ``tokenizer`` is the path of a tokenizers file on the driver.  The ids are
    those of the library's encode(text, add_special_tokens=False) without
    truncation or padding.  Null and empty texts have no ids; repeated rows and
    rows without doc_id stay.
    """
    json = tokenizer_json(tokenizer)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(word_encoder(json))
        for batch in found:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids = [encoder.encode(t.as_py() or "") for t in part.column(1)]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, the library's decode(ids, skip_special_tokens=False).

    Null ids decode to the empty text.
    """
    json = tokenizer_json(tokenizer)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = word_encoder(json).library
        for batch in found:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                texts = [library.decode(x.as_py() or [], skip_special_tokens=False) for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(batches, "doc_id long, ids array<int>, text string")
