"""Operators that compare documents with each other, against brute force on small made-up rows."""

import random
from collections import defaultdict

import numpy as np
import pytest

from sentinela.llm import boilerplate, embeddings, mixing, simhash
from sentinela.operators.components import connected_components


def groups(ids, near):
    """The smallest id reachable from each of ``ids`` by ``near``."""
    label = {i: i for i in ids}
    while True:
        new = {i: min(label[j] for j in ids if i == j or near(i, j)) for i in ids}
        if new == label:
            return label
        label = new


def test_components_of_chains_stars_and_odd_rows(spark, work):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, x) for x in range(50, 70)] + [(3, 3), (None, 4), (8, 7), (8, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, 8, *range(50, 70)]}}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("crowd", [2, 64])
def test_close_pairs_connect_all_close_fingerprints(spark, work, distance, crowd):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(10)}
    for base in list(prints)[:4]:
        for _ in range(25):
            prints.add(base := base ^ (1 << rng.randrange(64)))
    prints = dict(enumerate(prints))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    pairs = simhash.close_pairs(spark.createDataFrame(rows, "id long, fingerprint long"), distance, crowd)
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= distance for r in pairs.collect())
    found = {r.node: r.component for r in connected_components(pairs).collect()}
    want = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= distance)
    assert {i: found.get(i, i) for i in prints} == want


def test_near_duplicates_of_odd_texts(spark, odd_docs, work):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    label = {r.doc_id: (r.fingerprint, r.component_id) for r in found}
    assert label[2] == label[3] == label[4] == ("0" * 16, 2)
    assert label[5][1] == 5 and label[None][1] is None
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_near_copies_are_decided_by_row(spark, work):
    import corpus_pipeline

    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, text("a")), (2, text("b")), (2, text("b")), (5, text("a")), (5, text("c")), (6, text("c").upper()), (7, text("d")), (7, text("d").upper()), (None, text("a"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text.lower()) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect())
    assert found == [(0, text("a")), (1, text("a")), (2, text("b")), (5, text("c")), (7, text("d"))]


def test_embeddings_of_every_length_are_compared(spark, work):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.0, 0.1]), (6, [3.0]), (7, [0.0]), (8, None)]
    found = embeddings.embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False), 4: (1, 4, True), 5: (1, 4, False), 6: (0, 6, True), 7: (0, 7, True), 8: (0, 8, True)}


def test_embedding_links_equal_brute_force(spark, work):
    rng = np.random.default_rng(5)
    rows = list(rng.normal(size=(60, 12)))
    rows += [r + rng.normal(scale=0.09, size=12) for r in rows[:20] for _ in range(4)] + [rows[0], 3 * rows[0]] * 3
    unit = np.array([r / np.linalg.norm(r) for r in np.array(rows, np.float32).astype(float)])
    near = unit @ unit.T >= 0.95
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0]]
    data = [(i, [None if x is None else float(x) for x in r] if r is not None else None) for i, r in enumerate([*rows, *odd])]
    found = {r.vec_id: r for r in embeddings.embedding_duplicates(spark.createDataFrame([*data, (None, data[0][1])], "vec_id long, embedding array<float>"), tile=30).collect()}
    want = groups(range(len(rows)), lambda a, b: near[a, b])
    assert near.sum() > len(rows) + 100
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id) == (near[i].sum() - 1, want[i])
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(rows), len(data)))


def test_shared_lines_go_but_for_the_first(spark, odd_docs, work):
    rows = [(i, f"own {i}\n  Notice \n\nNotice", f"s{i % 12}", 7) for i in range(24)] + [(50, "pair", "x", 7), (51, "pair", "y", 7), (52, None, "z", 7)]
    found = {r.doc_id: r for r in boilerplate.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string, gone int")).collect()}
    assert found[0].text == "own 0\n  Notice \n" and found[0].n_removed == 1
    assert found[9].text == "own 9\n" and found[9].n_removed == 2 and found[9].gone == 7
    assert found[50].text == found[51].text == "pair" and found[52].text is None
    clean = boilerplate.remove_shared_lines(odd_docs, min_sites=2).collect()
    assert len(clean) == odd_docs.count()
    assert {r.doc_id: r.text for r in clean}[7] == ""


def test_long_lines_go_from_two_sources_on(spark, work):
    passage = lambda name, words: " ".join(f"{name}{i}" for i in range(words))
    shared, short, local = passage("a", 50), passage("b", 49), passage("c", 60)
    rows = [(1, f"{shared}\n{short}\none", "x"), (2, f"two\n {shared} \n{short}", "y"), (3, f"{local}\nthree", "x"), (4, f"{local}\nfour", "x"), (5, shared, None)]
    found = {r.doc_id: r.text for r in boilerplate.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {1: rows[0][1], 2: f"two\n{short}", 3: rows[2][1], 4: rows[3][1], 5: ""}


def test_line_spread_near_the_threshold_is_exact(spark, work):
    rows = [(line, f"site{s}") for line in range(90, 111) for s in range(line)]
    found = boilerplate.spread_lines(spark.createDataFrame(rows, "line long, site string"), 100)
    assert {r.line for r in found.collect()} == set(range(100, 111))


def fill(sizes, weights, most):
    """Targets by sharing what is above the limit again and again."""
    target, fixed = dict.fromkeys(sizes, 0.0), set()
    while True:
        left = sum(sizes.values()) - sum(target[s] for s in fixed)
        free = [s for s in sizes if s not in fixed]
        for s in free:
            target[s] = left * weights[s] / sum(weights[x] for x in free)
        above = {s for s in free if target[s] > most * sizes[s]}
        if not above:
            return target
        for s in above:
            target[s] = most * sizes[s]
        fixed |= above


def test_mix_meets_its_targets(spark, work):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice("aaaaaaaabcdé") if i % 9 else None) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs, block_docs=32, shard_blocks=4).collect()
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(docs.repartition(5), block_docs=32, shard_blocks=4).collect()))
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.size * len(r.shards)
        target[r.source] = r.target
        assert len(r.shards) <= 3
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = fill(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    for s in sizes:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) < 60
    assert mixing.mix_documents(docs, block_docs=32, shard_blocks=4).count() == sum(len(r.shards) for r in plan)


def test_mix_goes_on_where_a_long_document_does_not_fit(spark, work):
    words = {**{i: 1 + i % 7 for i in range(400)}, 400: 1500}
    rows = [(i, " ".join(["w"] * n), "a") for i, n in words.items()] + [(1000 + i, " ".join(["w"] * 100), "b") for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        plan = [r for r in mixing.plan_mix(docs, block_docs=32, shard_blocks=4, seed=seed).collect() if r.source == "a"]
        taken, fewest = sum(r.size * len(r.shards) for r in plan), min(len(r.shards) for r in plan)
        assert 0 <= round(plan[0].target) - taken < min(r.size for r in plan if len(r.shards) == fewest)


def test_quotas_are_dealt_out_exactly(spark):
    quotas = {"a": 40, "b": 7, None: 21, "c": 1}
    found = mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "source string, blocks long"), 9).collect()
    by_source, by_shard = defaultdict(int), defaultdict(int)
    for r in found:
        assert r.blocks >= 0
        by_source[r.source] += r.blocks
        by_shard[r.shard] += r.blocks
    assert by_source == quotas and len(by_shard) == 9 and set(by_shard.values()) <= {7, 8}


def test_mix_of_odd_rows(spark, odd_docs, work):
    mixed = mixing.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() >= 0
    assert mixing.plan_mix(odd_docs).count() == odd_docs.count()
    assert mixing.plan_mix(odd_docs.limit(0)).count() == 0


def test_pipeline_keeps_the_columns_and_one_of_each_copy(spark, odd_docs, work):
    import corpus_pipeline

    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == odd_docs.columns, name
    assert "ids" in corpus_pipeline.STAGES[-1][1](spark, docs, "").columns
