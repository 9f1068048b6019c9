"""Language identification by word frequencies, backing off to character n-grams.

A word the model knows is scored by how frequent it is in each language.  For a
word it doesn't know, the longest character n-grams that the model knows decide:
first those of four letters, then three, two and one.  Every word and n-gram of
the documents to learn from is known.  Terms are held as sorted 64-bit hashes, each
with only the languages it was seen in, so millions of them fit into a worker.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sentinela.session import checkpoint_root

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST = 4
#: The seed of Spark's ``xxhash64``, which hashes the terms to learn.
SEED = 42


def grams(word: str, size: int) -> list[str]:
    """The n-grams of ``word`` of ``size`` letters; a space marks its ends except for single letters.

    Each starts with a hyphen, which no word has, so that none is taken for a word.
    """
    text = f" {word} " if size > 1 else word
    return ["-" + text[i:i + size] for i in range(len(text) - size + 1)]


@dataclass
class LanguageModel:
    """What is known of each term, by its hash.

    Term i of the sorted ``terms`` was seen in the languages ``seen[starts[i]:starts[i + 1]]``,
    and ``gains`` says how much likelier than an unseen term each of them makes it, as a
    logarithm.  ``unseen`` has the log frequency of an unseen term by language.
    """

    langs: list[str]
    unseen: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    seen: np.ndarray
    gains: np.ndarray

    #: Words beyond this many add no more certainty to a score.
    SURE = 20

    def find(self, terms: Iterable[str]) -> np.ndarray:
        """The place of each term, -1 for unknown ones."""
        wanted = np.array([xxh64_intdigest(t.encode(), SEED) for t in terms], np.uint64).view(np.int64)
        at = np.minimum(np.searchsorted(self.terms, wanted), len(self.terms) - 1)
        return np.where(self.terms[at] == wanted, at, -1)

    def known_terms(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """The places of the terms that score the words of ``counts``, and the weight of each."""
        words, weights = list(counts), np.fromiter(counts.values(), float, len(counts))
        at = self.find(words)
        places, shares = [at[at >= 0]], [weights[at >= 0]]
        left = np.flatnonzero(at < 0)
        for size in range(LONGEST, 0, -1):
            parts = [grams(words[i], size) for i in left]
            owners = np.repeat(np.arange(len(left)), [len(p) for p in parts])
            if not len(owners):
                continue
            at = self.find(g for p in parts for g in p)
            owners, at = owners[at >= 0], at[at >= 0]
            known = np.bincount(owners, minlength=len(left))
            places.append(at)
            shares.append(weights[left][owners] / known[owners])
            left = left[known == 0]
        return np.concatenate(places), np.concatenate(shares)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of ``text`` and its probability; ('und', 0) without a letter."""
        counts = Counter(LETTERS.findall((text or "").lower()))
        if not counts or not self.langs:
            return UNKNOWN, 0.0
        places, shares = self.known_terms(counts)
        first, sizes = self.starts[places], self.starts[places + 1] - self.starts[places]
        entries = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        total = shares.sum() * self.unseen + np.bincount(self.seen[entries], np.repeat(shares, sizes) * self.gains[entries], len(self.langs))
        total *= min(1.0, self.SURE / counts.total())
        chance = np.exp(total - total.max())
        return self.langs[int(chance.argmax())], float(chance.max() / chance.sum())


def sample_by_language(docs: DataFrame, most_docs: int) -> DataFrame:
    """lang and text of about ``most_docs`` documents of each language, picked by a hash; all if it has no more.

    Rows without text or language are left out.  Rows that repeat doc_id and text are picked together.
    """
    sizes = {r.lang: r.n for r in docs.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n")).collect()}
    large = [x for lang, n in sorted(sizes.items()) if n > most_docs for x in (F.lit(lang), F.lit(most_docs / n))]
    taught = docs.where("text is not null and lang is not null")
    if large:
        place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
        taught = taught.where(place < F.coalesce(F.try_element_at(F.create_map(*large), F.col("lang")), F.lit(1.0)))
    return taught.select("lang", "text")


def learn_languages(docs: DataFrame, most_docs: int = 20_000) -> LanguageModel:
    """A model of the languages that ``docs`` (doc_id, text, lang) name; rows without text or lang teach nothing.

    It learns from about ``most_docs`` documents of each language, and from every
    word of them.  Repeated rows count as often as they occur.
    """

    def words(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def out() -> pa.RecordBatch:
            langs, terms = zip(*counts) if counts else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(terms, pa.string()), pa.array(counts.values(), pa.int64())], ["lang", "term", "n"])

        for batch in found:
            for lang, text in zip(batch.column(0), batch.column(1)):
                lang = lang.as_py()
                for word, n in Counter(LETTERS.findall(text.as_py().lower())).items():
                    counts[lang, word] += n
                if len(counts) > 300_000:
                    yield out()
                    counts.clear()
        yield out()

    def parts(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            counts: Counter = Counter()
            for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                for size in range(1, LONGEST + 1):
                    for gram in grams(word, size):
                        counts[lang, gram] += n
            langs, terms = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(terms, pa.string()), pa.array(counts.values(), pa.int64())], ["lang", "term", "n"])

    checkpoint_root(docs.sparkSession)
    kind = "lang string, term string, n long"
    count = lambda rows: rows.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    known = count(sample_by_language(docs, most_docs).mapInArrow(words, kind)).checkpoint()
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    langs = sorted(sizes)
    if not langs:
        return LanguageModel([], *(np.zeros(0) for _ in range(5)))
    number = F.create_map(*(F.lit(x) for item in zip(langs, range(len(langs))) for x in item))[F.col("lang")]
    found = known.unionByName(count(known.mapInArrow(parts, kind))).select(
        F.xxhash64("term").alias("term"), number.cast("int").alias("lang"), F.log(2.0 * F.col("n") + 1).cast("float").alias("gain")).toArrow()
    terms, seen, gains = (c.to_numpy() for c in found.columns)
    order = np.lexsort((seen, terms))
    terms, starts = np.unique(terms[order], return_index=True)
    return LanguageModel(
        langs, -np.log(2.0 * (np.array([sizes[x] for x in langs]) + 1)), terms, np.append(starts, len(order)), seen[order], gains[order])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (its probability) of every row of ``docs``, from the text alone.

    Null texts and texts without a letter are 'und' with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            said = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            langs, scores = zip(*said) if said else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, lang_pred string, score double")


def keep_certain(docs: DataFrame, model: LanguageModel, least: float) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose language has a probability of ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            said = [shared.value.predict(t.as_py()) for t in batch.column("text")]
            yield batch.filter(pa.array([lang != UNKNOWN and score >= least for lang, score in said], pa.bool_()))

    return docs.mapInArrow(batches, docs.schema)
