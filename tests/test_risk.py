"""Admission risk factors against a plain fit; all notifications are made up."""

import numpy as np
import pytest
from builders import notifications

from sentinela.operators.risk import CONDITIONS, FACTORS, hospitalization_risk_factors


def plain_fit(x, y):
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        information = (x * (p * (1 - p))[:, None]).T @ x
        b += np.linalg.solve(information, x.T @ (y - p))
    return b, np.sqrt(np.diag(np.linalg.inv(information)))


def test_fit_equals_a_plain_one(spark):
    rng = np.random.default_rng(3)
    rows, x, y = [], [], []
    for i in range(1500):
        present = rng.random(7) < 0.3
        present[1] = False
        age, sex = int(rng.integers(0, 100)), int(rng.integers(1, 3))
        admitted = rng.random() < 1 / (1 + np.exp(3 - 1.2 * present[0] - 0.3 * age / 10 - 0.5 * (sex == 2)))
        row = {"HOSPITALIZ": 1.0 if admitted else 2.0, "CS_SEXO": sex, "NU_IDADE_N": 4000.0 + age, "ID_REGIONA": float(i),
               **{c: 1.0 if p else [2.0, 9.0, None][i % 3] for c, p in zip(CONDITIONS, present)}}
        rows += [row, {**row, "EXTRACT_ID": 2}] if i % 4 == 0 else [row]
        x.append([1, *present[[0, 2, 3, 4, 5, 6]], age / 10, sex == 2])
        y.append(admitted)
    rows += [{**rows[0], "HOSPITALIZ": 9.0}, {**rows[0], "CS_SEXO": 9}, {**rows[0], "NU_IDADE_N": 3011.0}, {**rows[0], "NU_IDADE_N": None}]
    found = {r.factor: r for r in hospitalization_risk_factors(notifications(spark, rows)).collect()}
    b, error = plain_fit(np.array(x, float), np.array(y, float))
    assert list(found) == FACTORS and tuple(found["HEMATOLOG"])[1:] == (None, None, None)
    for factor, c, s in zip([f for f in FACTORS if f != "HEMATOLOG"], b[1:], error[1:]):
        assert tuple(found[factor])[1:] == pytest.approx(tuple(np.exp([c, c - 1.96 * s, c + 1.96 * s])), rel=1e-6)


def test_nothing_to_fit(spark):
    base = {"HOSPITALIZ": 1.0, "CS_SEXO": 1, "NU_IDADE_N": 4020.0}
    for rows in ([], [base], [base, {**base, "HOSPITALIZ": 2.0, "CS_SEXO": 2}]):
        assert all(r.odds_ratio is None for r in hospitalization_risk_factors(notifications(spark, rows)).collect())
