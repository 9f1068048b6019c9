"""Whitening against a plain eigendecomposition, on made-up vectors."""

import numpy as np
import pytest

from sentinela.llm.whitening import whiten

COLUMNS = "vec_id long, embedding array<float>, n int, x int"


def brute_force(rows, components=4):
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    fit = np.unique(list(x.values()), axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    deviation = {i: sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(v, fit.sum(axis=0))) for i, v in x.items()}
    white = {i: (v - fit.mean(axis=0)) @ axes / np.sqrt(values) for i, v in x.items()}
    return len(fit), deviation, white, values / np.trace(centred.T @ centred / len(fit))


def test_components_match_an_eigendecomposition(spark, work):
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(12, 12)) * np.geomspace(1, 0.01, 12)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 12)) @ spread)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]
    odd = [(5000, None), (5001, []), (5002, [None] * 12), (5003, [float("nan")] * 12), (5004, [float("inf")] + [0.0] * 11)]
    found = whiten(spark.createDataFrame([(*r, 1, 1) for r in rows + odd], COLUMNS)).collect()
    n, deviation, white, explained = brute_force(rows)
    assert len(found) == 4 * len(rows)
    signs = {}
    for r in found:
        want = white[r.vec_id][r.component - 1]
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-9)
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9) and r.identity_error < 1e-9


def test_dependent_and_constant_dimensions(spark, work):
    rng = np.random.default_rng(6)
    flat = rng.normal(size=(50, 2))
    rows = [(i, [a, a, 3.0, b, 0.0]) for i, (a, b) in enumerate(flat.round(2).tolist())]
    found = whiten(spark.createDataFrame([(*r, 1, 1) for r in rows], COLUMNS)).collect()
    _, _, white, _ = brute_force(rows, 2)
    assert {r.component for r in found} == {1, 2}
    assert all(abs(r.whitened) == pytest.approx(abs(white[r.vec_id][r.component - 1]), abs=1e-6) for r in found)


def test_lengths_copies_and_empty_tables(spark, work):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 1.0]), (None, [2.0, 1.0]), (3, [1.0]), (4, [5.0]), (4, [5.0]), (5, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows], COLUMNS)
    found = sorted((r.vec_id or 0, r.component, r.n, round(abs(r.whitened), 9)) for r in whiten(table).collect())
    assert found == [(0, 1, 2, 1.0), (1, 1, 2, 1.0), (2, 1, 2, 1.0), (3, 1, 2, 1.0), (4, 1, 2, 1.0), (4, 1, 2, 1.0)]
    assert whiten(table.limit(0)).collect() == []


def test_deviations_beyond_64_bits_stay_exact(spark, work):
    rows = [(1, [2.0 ** 40, 0.0]), (2, [0.0, 3.0])]
    found = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame([(*r, 1, 1) for r in rows], COLUMNS)).collect()}
    assert found == {1: 2 ** 96 + 768 ** 2, 2: 2 ** 96 + 768 ** 2}
