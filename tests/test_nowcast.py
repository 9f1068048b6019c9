"""The nowcast against plain counting; all notifications are made up."""

import datetime as dt
import random
from collections import Counter

import pytest
from builders import notifications

from sentinela.operators.nowcast import nowcast

AS_OF = dt.date(2016, 4, 3)
UTC = dt.timezone.utc


def brute_force(rows):
    first = {}
    for r in rows:
        key = (r["ID_MUNICIP"], r["DT_NOTIFIC"], r["NU_IDADE_N"])
        if r["RECEIVED_AT"] < dt.datetime(2016, 4, 3, tzinfo=UTC):
            first[key] = min(first.get(key, r["RECEIVED_AT"]), r["RECEIVED_AT"])
    old, recent = [], Counter()
    for (city, day, _), landed in first.items():
        start = day - dt.timedelta(days=(day.weekday() + 1) % 7)
        age, delay = (AS_OF - start).days // 7 - 1, max(0, (landed.date() - start).days // 7)
        if age >= 52 and delay <= 52:
            old.append(delay)
        elif 0 <= age < 52:
            recent[city, start, age] += 1
    share = lambda age: sum(d <= age for d in old) / len(old) if old else None
    return {(c, s): (n, share(a), n / share(a) if share(a) else None) for (c, s, a), n in recent.items()}


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Auckland"])
def test_nowcast_equals_plain_counting(spark, zone):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        day = AS_OF - dt.timedelta(days=rng.randrange(-5, 1000))
        landed = dt.datetime.combine(day, dt.time(rng.choice([0, 2, 23]), 59), UTC) + dt.timedelta(days=int(rng.expovariate(0.05)))
        rows.append({"ID_MUNICIP": rng.choice([1, 2]), "DT_NOTIFIC": day, "RECEIVED_AT": landed, "NU_IDADE_N": float(i), "EXTRACT_ID": 1})
        if i % 5 == 0:
            rows.append({**rows[-1], "RECEIVED_AT": landed + dt.timedelta(days=30), "EXTRACT_ID": 2})
    was = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = {(r.municipality_id, r.week_start): (r.reported, r.completeness, r.estimated) for r in nowcast(notifications(spark, rows), AS_OF).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", was)
    want = brute_force(rows)
    assert set(found) == set(want)
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_nowcast_without_older_weeks(spark):
    rows = [{"ID_MUNICIP": 1, "DT_NOTIFIC": dt.date(2016, 3, 28), "RECEIVED_AT": dt.datetime(2016, 3, 30, tzinfo=UTC)}]
    assert [tuple(r) for r in nowcast(notifications(spark, rows), AS_OF).collect()] == [(1, dt.date(2016, 3, 27), 1, None, None)]
    assert nowcast(notifications(spark, []), AS_OF).collect() == []
    with pytest.raises(ValueError):
        nowcast(notifications(spark, []), dt.date(2016, 4, 4))
