"""The space-time scan against a plain search of all circles; all cases are made up."""

import datetime as dt
import math
import random

import pytest
from builders import notifications
from test_clusters import apart_km

from sentinela.operators.scan_statistic import SPANS, space_time_clusters

AS_OF = dt.date(2016, 4, 3)
CENTERS = "municipality_id long, center_lat double, center_lon double"


def brute_force(cases, points, radius, least):
    """{municipality: (center, span, cases, expected, score)} of the clusters, best first."""
    total = {c: len(days) for c, days in cases.items() if c in points}
    everyone, circles = sum(total.values()), []
    for center in total:
        near = {c: apart_km(points[center], points[c]) for c in total}
        for reach in sorted({d for d in near.values() if d <= radius}):
            inside = [c for c, d in near.items() if d <= reach]
            for span in SPANS:
                n = sum(d <= span for c in inside for d in cases[c])
                e = sum(total[c] for c in inside) * sum(d <= span for c in total for d in cases[c]) / everyone
                if n > e:
                    score = n * math.log(n / e) + ((everyone - n) * math.log((everyone - n) / (everyone - e)) if n < everyone else 0)
                    circles.append((-score, center, len(inside), span, n, e, inside))
    found = {}
    for score, center, _, span, n, e, inside in sorted(circles):
        if -score >= least and not found.keys() & set(inside):
            found |= {c: (center, span, n, e, -score) for c in inside}
    return found


def scan(spark, cases, points, **options):
    rows = [{"ID_MUNICIP": c, "DT_NOTIFIC": AS_OF - dt.timedelta(days=d), "NU_IDADE_N": float(i)} for c, days in cases.items() for i, d in enumerate(days)]
    centers = spark.createDataFrame([(c, *p) for c, p in points.items()] + [(999, None, None)], CENTERS)
    return {r.municipality_id: r for r in space_time_clusters(notifications(spark, rows), centers, AS_OF, **options).collect()}


@pytest.fixture(scope="module")
def country():
    rng = random.Random(5)
    points = {c: (rng.uniform(-12, -8), rng.uniform(-50, -46)) for c in range(1, 41)}
    points[12] = points[13]
    return rng, points, {c: [rng.randrange(1, 365) for _ in range(rng.randrange(5, 40))] for c in [*points, 999]}


def test_clusters_equal_a_plain_search(spark, country):
    rng, points, cases = country
    outbreak = {c: days + [rng.randrange(1, 22) for _ in range(15)] * (c in points and apart_km(points[c], points[7]) < 100 or c in (20, 31)) for c, days in cases.items()}
    found, want = scan(spark, outbreak, points, min_score=0.2, outcomes=99), brute_force(outbreak, points, 150, 0.2)
    assert set(found) == set(want) and len({w[0] for w in want.values()}) > 3
    for c, row in found.items():
        assert tuple(row)[1:6] == pytest.approx(want[c])
    assert found[7].p_value == 0.01 and max(r.p_value for r in found.values()) > 0.5


def test_even_cases_show_no_cluster(spark, country):
    _, points, cases = country
    assert all(r.p_value > 0.05 for r in scan(spark, cases, points, outcomes=199).values())
    assert scan(spark, {}, points) == {}
