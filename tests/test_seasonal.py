import math

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from sentinela.operators import seasonal

# Statistic vectors: values of one week across years and the band they must give.
VECTORS = [
    ([1, 2, 3, 4, 5, 6, 7, 8], (2.5, 4.5, 6.5), (0, 12.5), (1, 8), (0, 12.407272), (1, 8)),
    ([1, 2, 3, 4, 5, 6, 7], (2.5, 4, 5.5), (0, 10), (1, 7), (0, 9.930454), (1, 7)),
    ([0, 0, 0, 0, 0, 3, 9, 40], (0, 0, 0), (0, 0), (0, 0), (0, 0), (0, 0)),
    ([10, 12, 13, 15, 18, 20, 22, 300], (12.5, 16.5, 21), (0, 33.75), (10, 22), (0, 33.302952), (10, 22)),
    ([1, 50, 52, 54, 56, 58, 60, 62], (51, 55, 59), (39, 71), (50, 62), (39.185457, 70.814543), (50, 62)),
    ([10, 10, 10, 10, 11, 20, 20, 33], (10, 10.5, 20), (0, 35), (10, 33), (0, 30.268179), (10, 20)),
    ([4], (4, 4, 4), (4, 4), (4, 4), (4, 4), (4, 4)),
]


def _totals(spark, groups):
    rows = []
    for g, values in enumerate(groups):
        for i, v in enumerate(values):
            year = 2000 + i
            rows.append((g, year * 100 + 1, year, 1, int(v)))
    return spark.createDataFrame(rows, "municipality_id long, year_week int, year int, week int, cases long")


def test_carling_multiplier():
    assert abs(seasonal.carling_k(7) - 1.976817912) < 1e-9
    with pytest.raises(ValueError):
        seasonal.carling_k(1)


def test_statistic_vectors(spark):
    band = seasonal.seasonal_band(_totals(spark, [v[0] for v in VECTORS])).orderBy("municipality_id").collect()
    for row, (_, hinge, tukey, tukey_w, carling, carling_w) in zip(band, VECTORS):
        assert (row.q1, row.q2, row.q3) == pytest.approx(hinge)
        assert (row.tukey_lo, row.tukey_hi) == pytest.approx(tukey, abs=1e-6)
        assert (row.tukey_whisker_lo, row.tukey_whisker_hi) == tukey_w
        assert (row.carling_lo, row.carling_hi) == pytest.approx(carling, abs=1e-6)
        assert (row.carling_whisker_lo, row.carling_whisker_hi) == carling_w


def _brute(values, method):
    xs = sorted(values)

    def med(a):
        return (a[(len(a) - 1) // 2] + a[len(a) // 2]) / 2

    q2 = med(xs)
    q1 = med([x for x in xs if x <= q2])
    q3 = med([x for x in xs if x >= q2])
    r = q3 - q1
    if method == "carling":
        k = seasonal.carling_k(7)
        lo, hi = max(0.0, q2 - k * r), q2 + k * r
    else:
        lo, hi = max(0.0, q1 - 1.5 * r), q3 + 1.5 * r
    return q1, q3, lo, hi, min(x for x in xs if x >= lo), max(x for x in xs if x <= hi)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.integers(0, 500), min_size=1, max_size=10), min_size=1, max_size=4))
def test_channel_matches_brute_force(spark, groups):
    totals = _totals(spark, groups)
    for method in ("carling", "tukey"):
        got = {(r.municipality_id, r.year): r for r in seasonal.endemic_channel(totals, method=method).collect()}
        for g, values in enumerate(groups):
            q1, q3, lo, hi, wlo, whi = _brute(values, method)
            assert q1 <= q3
            for i, v in enumerate(values):
                r = got[(g, 2000 + i)]
                assert r.cases == v
                assert (r.q1, r.q3) == pytest.approx((q1, q3))
                assert (r.fence_lo, r.fence_hi) == pytest.approx((lo, hi))
                assert (r.whisker_lo, r.whisker_hi) == (wlo, whi)
                assert r.fence_lo <= r.whisker_lo <= r.whisker_hi <= r.fence_hi


def test_year_filter_after_statistics(spark):
    totals = _totals(spark, [[1, 2, 3, 4, 5, 6, 7, 8]])
    all_years = seasonal.endemic_channel(totals).where(F.col("year") == 2003).collect()
    one_year = seasonal.endemic_channel(totals, year=2003).collect()
    assert all_years == one_year and len(one_year) == 1 and one_year[0].q1 == 2.5


def test_scale_limit_interpolates_weighted_medians(spark):
    rows = []
    for week, values in ((1, [0, 2, 4]), (2, [10, 10])):
        for i, v in enumerate(values):
            rows.append((1, (2000 + i) * 100 + week, 2000 + i, week, v))
    totals = spark.createDataFrame(rows, "municipality_id long, year_week int, year int, week int, cases long")
    r = seasonal.scale_limit(totals).collect()[0]
    medians = sorted([2.0] * 3 + [10.0] * 2)

    def pct(p):
        pos = p * (len(medians) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return medians[lo] + (medians[hi] - medians[lo]) * (pos - lo)

    assert (r.s1, r.s3) == pytest.approx((pct(0.25), pct(0.75)))
    assert r.upper_limit == pytest.approx(pct(0.75) + 1.5 * (pct(0.75) + pct(0.25)))


def test_anomaly_runs_cross_year_end(spark):
    rows = [(1, 201352, 10), (1, 201353, 12), (1, 201401, 11), (1, 201402, 0), (1, 201403, 9)]
    ch = spark.createDataFrame(
        [(m, yw, c, 5.0) for m, yw, c in rows], "municipality_id long, year_week int, cases long, fence_hi double"
    )
    runs = sorted(tuple(r) for r in seasonal.anomaly_runs(ch).collect())
    assert runs == [(1, 201352, 201401, 3, 33, 12), (1, 201403, 201403, 1, 9, 9)]
