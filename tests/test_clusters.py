"""Case clusters against a comparison of all pairs, on made-up points."""

import math
import random
from collections import defaultdict

import pytest

from sentinela.operators.clusters import unit_clusters

COLUMNS = "year_week int, municipality_id long, unit_id long, cases long, lat double, lon double"


def apart_km(a, b):
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def brute_force(rows, radius):
    found = []
    by_week = defaultdict(list)
    for r in rows:
        by_week[r[0]].append(r)
    for week in by_week.values():
        label = list(range(len(week)))
        for i, a in enumerate(week):
            for j in range(i):
                if apart_km(a[4:], week[j][4:]) <= radius and label[i] != label[j]:
                    old, new = label[i], label[j]
                    label = [new if x == old else x for x in label]
        for i, r in enumerate(week):
            mine = [week[j] for j, x in enumerate(label) if x == label[i]]
            if len(mine) > 1:
                found.append((*r, *min(m[1:3] for m in mine), len(mine), sum(m[3] for m in mine)))
    return sorted(found)


@pytest.mark.parametrize("center,radius", [((-16.0, -49.0), 2.0), ((0.0, 180.0), 2.0), ((89.99, 10.0), 1.0), ((-3.0, 12.0), 300.0)])
def test_clusters_equal_brute_force(spark, center, radius):
    rng = random.Random(int(radius))
    spread = radius * 6 / 111
    rows = []
    for unit in range(70):
        lat = min(90.0, center[0] + rng.uniform(-spread, spread))
        lon = (center[1] + rng.uniform(-spread, spread) / max(0.01, math.cos(math.radians(lat))) + 180) % 360 - 180
        for week in rng.sample([201401, 201402, 201403], 2):
            rows += [(week, 52 + unit % 3, unit, rng.randrange(1, 9), lat, lon)]
            if unit % 9 == 0:
                rows += [(week, 60, unit, 1, lat, lon)]
    assert sorted(map(tuple, unit_clusters(spark.createDataFrame(rows, COLUMNS), radius).collect())) == brute_force(rows, radius)


def test_points_on_either_side_of_a_cell_edge_and_a_lone_pair(spark):
    step = math.degrees(1.9 / 6371)
    rows = [(201401, 1, i, 2, i * step, 0.0) for i in range(8)] + [(201402, 1, 1, 5, 0.0, 0.0), (201402, 2, 1, 6, 0.0, 0.0), (201402, 3, 1, 6, 1.0, 0.0)]
    found = unit_clusters(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {(r.year_week, r.cluster_municipality_id, r.cluster_unit_id, r.cluster_units, r.cluster_cases) for r in found} == {(201401, 1, 0, 8, 16), (201402, 1, 1, 2, 11)}
    assert len(found) == 10
    assert unit_clusters(spark.createDataFrame([], COLUMNS)).collect() == []
    with pytest.raises(ValueError):
        unit_clusters(spark.createDataFrame([], COLUMNS), 0)
