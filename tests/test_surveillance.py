"""The surveillance jobs against their reference SQL and plain Python."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from builders import notifications
from oracle import compare, duck

from sentinela.functions.gamma import quantile
from sentinela.operators.drift import extract_drift
from sentinela.operators.forecast import forecast_weekly_cases
from sentinela.operators.geo import address_as_of
from sentinela.operators.reproduction import reproduction_number, serial_interval
from sentinela.plans import surveillance
from sentinela.plans import surveillance_sql as S

SQL = {
    "nowcast_recent_weeks": S.NOWCAST_SQL, "extract_drift_report": S.EXTRACT_DRIFT_SQL,
    "incidence_endemic_channel": S.INCIDENCE_CHANNEL_SQL, "residence_endemic_channel": S.RESIDENCE_CHANNEL_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    message = compare(getattr(surveillance, name)(spark, root), duck(root), SQL[name])
    assert message is None, message


# --- forecast ------------------------------------------------------------------

CALENDAR = [(y, w) for y in range(2013, 2021) for w in range(1, 54)]


def totals(spark, series):
    rows = [(city, y * 100 + w, y, w, n) for city, cases in series.items() for (y, w), n in zip(CALENDAR, cases)]
    return spark.createDataFrame(rows + [(1, 202102, 2021, 2, 500)], "municipality_id long, year_week int, year int, week int, cases long")


def test_forecast_equals_plain_python_and_never_looks_ahead(spark):
    rng = random.Random(1)
    series = {c: [rng.randrange(c * 10) for _ in CALENDAR] for c in (1, 2, 7)}
    level = {c: lambda t, x=x: sum(x[max(0, t - 7):t - 3]) / 4 for c, x in series.items()}
    seasons = lambda t: [p for p in range(t % 53, t, 53) if p >= 7]
    around = lambda x, p: sum(x[p - 2:p + 3]) / 5
    want = {}
    for t in range(CALENDAR.index((2018, 1)), len(CALENDAR) + 4):
        after = {c: sum(around(x, p) for p in seasons(t)) for c, x in series.items()}
        before = {c: sum(level[c](p) for p in seasons(t)) for c in series}
        country = (sum(after.values()) + 1) / (sum(before.values()) + 1)
        year, week = CALENDAR[t] if t < len(CALENDAR) else (2021, t - len(CALENDAR) + 1)
        for c, x in series.items():
            exact = level[c](t) * (after[c] + 20 * country) / (before[c] + 20)
            want[c, year * 100 + week] = (x[t] if t < len(x) else None, exact)
    found = {(r.municipality_id, r.year_week): (r.cases, r.forecast) for r in forecast_weekly_cases(totals(spark, series)).collect()}
    assert set(found) == set(want)
    assert all(found[k][0] == want[k][0] and abs(found[k][1] - want[k][1]) <= 0.5 + 1e-9 for k in want)

    cut = CALENDAR.index((2019, 30))
    changed = {c: x[:cut] + [n * 9 + 5 for n in x[cut:]] for c, x in series.items()}
    again = {(r.municipality_id, r.year_week): r.forecast for r in forecast_weekly_cases(totals(spark, changed)).collect()}
    assert all(again[k] == found[k][1] for k in found if k[1] < 201934) and any(again[k] != found[k][1] for k in found)


def test_forecast_beats_simple_guesses(spark, data_dir):
    found = surveillance.forecast_weekly_cases(spark, os.path.join(data_dir, "sf0.1")).toPandas().dropna()
    rows = {(r.municipality_id, r.year_week): r.cases for r in found.itertuples()}
    all_weeks = duck(os.path.join(data_dir, "sf0.1")).execute(S.with_common_tables("SELECT municipality_id, year_week, cases FROM totals")).fetchall()
    known = {(c, w): n for c, w, n in all_weeks}
    order = [y * 100 + w for y, w in CALENDAR]
    back = {w: order[i - 4] for i, w in enumerate(order) if i >= 4}
    error = (found.forecast - found.cases).abs().sum()
    assert found.forecast.min() >= 0
    assert error < 0.9 * sum(abs(n - known[c, back[w]]) for (c, w), n in rows.items())
    assert error < 0.9 * sum(abs(n - np.median([known[c, y * 100 + w % 100] for y in range(2013, w // 100)])) for (c, w), n in rows.items())


# --- reproduction number ----------------------------------------------------------

def test_gamma_quantiles():
    known = {(1, 0.975): -math.log(0.025), (1, 0.025): -math.log(0.975), (2, 0.5): 1.6783469900166605, (10, 0.975): 17.084803}
    assert all(quantile(np.array([float(a)]), p)[0] == pytest.approx(x, rel=1e-6) for (a, p), x in known.items())
    large = quantile(np.array([1e6]), 0.975)[0]
    assert large == pytest.approx(1e6 + 1.959964 * 1e3 + (1.959964 ** 2 - 1) / 3, abs=0.01)


def test_reproduction_number_of_a_growing_epidemic(spark):
    start, truth = dt.date(2015, 3, 1), 1.6
    weights, daily = serial_interval(), [200.0]
    for d in range(1, 120):
        daily.append(truth * sum(w * daily[d - s] for s, w in enumerate(weights, 1) if s <= d) + (200 if d < 15 else 0))
    counts = [round(n) for n in daily]
    rows = [{"ID_MUNICIP": 1, "DT_SIN_PRI": start + dt.timedelta(days=d), "NU_IDADE_N": float(i)} for d, n in enumerate(counts) for i in range(n)]
    rows += [{"ID_MUNICIP": 2, "DT_SIN_PRI": start}, {"ID_MUNICIP": 2, "DT_SIN_PRI": start, "EXTRACT_ID": 2}, {"ID_MUNICIP": 2, "DT_SIN_PRI": None}]
    found = {(r.municipality_id, (r.week_start - start).days // 7): r for r in reproduction_number(notifications(spark, rows)).collect()}
    for week in range(8, 17):
        days = range(week * 7, week * 7 + 7)
        row = found[1, week]
        assert row.cases == sum(counts[d] for d in days)
        assert row.expected == pytest.approx(sum(w * counts[d - s] for d in days for s, w in enumerate(weights, 1) if s <= d))
        assert row.r_mean == pytest.approx((1 + row.cases) / (0.2 + row.expected)) and row.r_lo < truth < row.r_hi
    assert [found[2, w].cases for w in range(6)] == [1, 0, 0, 0, 0, 0] and (2, 6) not in found
    assert reproduction_number(notifications(spark, [])).collect() == []


# --- registry and extracts --------------------------------------------------------

def test_addresses_as_of_equal_a_nested_loop(spark):
    rng = random.Random(2)
    day0 = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
    registry = [(u, 5, "n", f"street {i}", rng.choice([None, "S/N"]), None, day0 + dt.timedelta(hours=rng.randrange(24 * 30)))
                for i, u in enumerate([1, 1, 1, 1, 2, 3, 3] * 3)]
    registry += registry[:4]
    cases = [(5, u, (day0 + dt.timedelta(days=d)).date(), 1) for u in (1, 2, 3, 4) for d in range(-3, 35)]
    found = address_as_of(
        spark.createDataFrame(cases, "municipality_id long, unit_id long, day date, cases long"),
        spark.createDataFrame(registry, "unit_id long, municipality_id long, unit_name string, street string, number string, district string, updated_at timestamp")).collect()
    assert len(found) == len(cases)
    for r in found:
        mine = sorted((x for x in registry if x[0] == r.unit_id), key=lambda x: x[6])
        held = [x for x in mine if x[6].date() <= r.day] or mine[:1]
        want = (held[-1][3], f"{held[-1][3]}, {held[-1][4] or ''}, ") if mine else (None, None)
        assert (r.street, r.address) == want


def test_drift_of_a_recoded_extract(spark):
    rows = [{"ID_AGRAVO": c, "EXTRACT_ID": e} for e, codes in [(1, ["A90", "A92", None]), (3, ["A90", "A90", "a90 ", None])] for c in codes]
    found = {r.extract_id: tuple(r)[2:] for r in extract_drift(notifications(spark, rows), ["ID_AGRAVO"]).collect()}
    assert found[1] == (3, 1, 2, None) and found[3][:3] == (4, 1, 1)
    assert found[3][3] == pytest.approx((1 / 2 - 1 / 3 + 1 / 3 + 1 / 4 + 1 / 3 - 1 / 4) / 2)
