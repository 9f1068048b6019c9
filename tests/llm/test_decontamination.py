"""Benchmark passages against a comparison of every span; all texts are made up for the tests."""

import random
import re

import pytest

from sentinela.llm.decontamination import mark_benchmark_text


def plain_words(text):
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    """(doc_id, n_words, n_hit, items) of each of ``docs``."""
    windows = {}
    for item, text in items:
        all_ = plain_words(text)
        for i in range(max(1, len(all_) - 9)) if all_ else ():
            windows.setdefault(tuple(all_[i:i + 10]), set()).add(item)
    rows = []
    for doc_id, text in docs:
        all_, hit, met = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(all_) - size + 1):
                if tuple(all_[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    met |= windows[tuple(all_[i:i + size])]
        rows.append((doc_id, len(all_), len(hit), sorted(str(i) for i in met if i is not None)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [7, 300_000])
def test_every_shared_span_is_found(spark, work, block):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("ab") + rng.choice(["", "É", "-c", "1"]) for _ in range(n))
    items = [(i, text(rng.randrange(8, 30))) for i in range(12)] + [(90, "Zeta, zeta!"), (91, "omega"), (92, ""), (93, None), (None, text(14)), (3, text(12))]
    docs = []
    for i in range(60):
        cut = rng.choice(items)[1] or ""
        start = rng.randrange(1 + len(cut))
        docs.append((i, f"{text(rng.randrange(40))} {cut[start:start + rng.randrange(90)].upper()}\n{text(5)}"))
    docs += [(100, None), (101, ""), (102, "so ZETA zeta zeta. Omega"), (102, "omega"), (102, "omega"), (None, items[0][1]), (103, "x " * 200_000 + items[1][1] + " y" * 400_000)]
    found = mark_benchmark_text(
        spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, items string, n_hit int").repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"), block).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == brute_force(docs, items)
    assert all(r.n_hit == sum(s.stop - s.start for s in r.spans) for r in found)


def test_empty_tables(spark, work):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in mark_benchmark_text(docs, items.limit(0)).collect()] == [(2, 0)]
    assert mark_benchmark_text(docs.limit(0), items).collect() == []
