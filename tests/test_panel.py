import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

import builders as B
from sentinela.operators.clean import clean_notifications
from sentinela.operators.counts import filter_valid_units, unit_week_counts
from sentinela.operators.panel import complete_panel, order_panel, panel_week, slice_week, unit_week_panel
from sentinela.operators.seasonal import (
    endemic_channel,
    label_anomalies,
    scale_limit,
    seasonal_mean,
    weekly_totals,
    weekly_totals_from_counts,
)
from sentinela.plans.dashboard import classified_panel, marker_scale


def _stages(spark, rows, ids):
    raw = B.notifications(spark, rows)
    clean = clean_notifications(raw, B.municipalities(spark, ids))
    counts = unit_week_counts(clean)
    valid = filter_valid_units(counts)
    panel = unit_week_panel(valid)
    return raw, clean, counts, valid, panel


def test_sample_shaped_city(spark):
    _, _, counts, valid, panel = _stages(spark, B.sample_rows(), [521880])
    assert counts.count() == 11
    assert panel.count() == 2120
    assert panel.agg(F.sum("cases")).first()[0] == 20
    assert {r[0] for r in panel.select("size_bucket").distinct().collect()} == {5}
    totals = weekly_totals(panel)
    assert totals.count() == 424
    means = {r.week: r.seasonal_mean for r in seasonal_mean(panel).collect()}
    assert [round(means[w], 6) for w in range(1, 8)] == [0.05, 0.1, 0.125, 0.1, 0.1, 0.0, 0.025]
    assert classified_panel(panel).where(F.col("level") == "above").count() == 11
    prev = {(r.unit_id, r.year_week): r.prev_cases for r in panel.where(F.col("prev_cases") != 1).collect()}
    assert prev == {(5126770, 201302): 2, (5126770, 201303): 4, (5126770, 201304): 2,
                    (5126770, 201305): 2, (5126770, 201306): 4}
    scale = {r.year_week: r.marker_scale for r in marker_scale(panel).collect()}
    assert {yw for yw, s in scale.items() if s == 15} == {201302, 201303, 201304, 201305, 201306}
    assert set(scale.values()) == {4, 15}
    channel = endemic_channel(totals).collect()
    assert all(r.q1 == r.q3 == r.fence_lo == r.fence_hi == r.whisker_lo == r.whisker_hi == 0 for r in channel)
    assert scale_limit(totals).first().upper_limit == 0
    high = label_anomalies(endemic_channel(totals)).collect()
    assert sorted(r.year_week for r in high) == [201301, 201302, 201303, 201304, 201305, 201307]
    assert {r.label for r in high} == {"high"}


def test_edge_case_table(spark):
    raw, clean, counts, valid, panel = _stages(spark, B.edge_rows(), [521880, 520870])
    assert raw.count() == 36 and clean.count() == 34
    assert counts.count() == 6 and valid.count() == 5
    per_city = {r[0]: r[1] for r in panel.groupBy("municipality_id").count().collect()}
    assert per_city == {521880: 850, 520870: 424}
    assert panel.agg(F.sum("cases")).first()[0] == 33
    prev = {r.year_week: r.prev_cases for r in panel.where(
        (F.col("municipality_id") == 521880) & (F.col("unit_id") == 2000001)).collect()}
    assert (prev[201353], prev[201401], prev[201402]) == (6, 1, 11)
    means = {(r.municipality_id, r.week): r.seasonal_mean for r in seasonal_mean(panel).collect()}
    assert abs(means[(521880, 1)] - 17 / 18) < 1e-12 and means[(520870, 1)] == 1.25
    buckets = {r.cases: r.size_bucket for r in panel.select("cases", "size_bucket").distinct().collect()}
    assert buckets[6] == 10 and buckets[11] == 15 and buckets[10] == 10 and buckets[5] == 5


def test_gap_filling_laws_and_city_independence(spark):
    rows = B.sample_rows() + B.edge_rows()
    _, _, _, valid, _ = _stages(spark, rows, [521880, 520870])
    full = complete_panel(valid)
    assert full.count() == full.select("municipality_id", "unit_id", "year_week").distinct().count()
    assert full.agg(F.sum("cases")).first()[0] == valid.agg(F.sum("cases")).first()[0]
    alone = complete_panel(valid.where(F.col("municipality_id") == 520870))
    together = full.where(F.col("municipality_id") == 520870)
    assert sorted(alone.collect()) == sorted(together.collect())
    from_counts = weekly_totals_from_counts(valid)
    from_panel = weekly_totals(full)
    assert sorted(from_counts.collect()) == sorted(from_panel.collect())


def test_order_panel_is_total_order(spark):
    _, _, _, valid, panel = _stages(spark, B.sample_rows(), [521880])
    keys = [(r.municipality_id, r.unit_id, r.year_week) for r in order_panel(panel.repartition(7)).collect()]
    assert keys == sorted(keys)


def test_seasonal_mean_from_counts_equals_panel_mean(spark):
    from sentinela.operators.seasonal import seasonal_mean_from_counts

    _, _, _, valid, panel = _stages(spark, B.sample_rows() + B.edge_rows(), [521880, 520870])
    assert sorted(seasonal_mean_from_counts(valid).collect()) == sorted(seasonal_mean(panel).collect())


_count_rows = st.lists(
    st.tuples(st.sampled_from([111111, 222222]), st.integers(1000000, 1000004),
              st.sampled_from([201250, 201301, 201453, 201702, 202053, 202104]), st.integers(1, 9)),
    min_size=1, max_size=25, unique_by=lambda r: r[:3],
)


@settings(max_examples=10, deadline=None)
@given(_count_rows, st.integers(1, 5))
def test_complete_panel_properties(spark, rows, parts):
    valid = spark.createDataFrame(rows, "municipality_id long, unit_id long, year_week int, cases long").repartition(parts)
    full = complete_panel(valid).collect()
    keys = [(r.municipality_id, r.unit_id, r.year_week) for r in full]
    assert len(keys) == len(set(keys))
    assert sum(r.cases for r in full) == sum(r[3] for r in rows)
    for muni in {r[0] for r in rows}:
        units = {r[1] for r in rows if r[0] == muni}
        extra = {r[2] for r in rows if r[0] == muni and not 2013 <= r[2] // 100 <= 2020}
        mine = [k for k in keys if k[0] == muni]
        assert len(mine) == len(units) * (424 + len(extra))
        alone = complete_panel(valid.where(f"municipality_id = {muni}")).collect()
        assert sorted(alone) == sorted(r for r in full if r.municipality_id == muni)


@pytest.mark.parametrize("year,week", [(2013, 1), (2014, 2), (2012, 52), (2021, 3), (2021, 7), (2015, 60), (2016, 1)])
def test_one_week_equals_its_slice_of_the_panel(spark, year, week):
    rows = [(1, 10, 201252, 4), (1, 10, 201301, 3), (1, 11, 201401, 7), (1, 11, 201402, 2), (2, 20, 202053, 5), (2, 20, 202103, 6), (1, 11, 201560, 8)]
    valid = spark.createDataFrame(rows, "municipality_id long, unit_id long, year_week int, cases long")
    want = slice_week(unit_week_panel(valid), year, week)
    assert sorted(map(str, panel_week(valid, year, week).collect())) == sorted(map(str, want.collect()))
