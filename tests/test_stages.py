import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders as B
from sentinela.plans import build
from sentinela.schema import PANEL_SCHEMA
from sentinela.session import work_dir
from sentinela.sources import stages
from sentinela.sources.scan import scan_notifications, write_notifications_csv
from sentinela.schema import GEOCODES_SCHEMA, HEALTH_UNITS_SCHEMA


def _panel_rows(muni, units, cases=1):
    return [(muni, u, 201301, 2013, 1, cases, 5, 1, -15.5, -47.9) for u in units]


def test_write_replaces_only_written_municipalities(spark):
    root = work_dir(spark, "test-stages")
    first = spark.createDataFrame(_panel_rows(1, [10, 11]) + _panel_rows(2, [20]), PANEL_SCHEMA)
    stages.write_stage(first, root, "panel")
    files_of_2 = set(spark.read.parquet(f"{root}/panel/municipality_id=2").inputFiles())
    second = spark.createDataFrame(_panel_rows(1, [12], cases=7), PANEL_SCHEMA)
    stages.write_stage(second, root, "panel")
    got = sorted((r.municipality_id, r.unit_id, r.cases) for r in stages.read_stage(spark, root, "panel").collect())
    assert got == [(1, 12, 7), (2, 20, 1)]
    assert set(spark.read.parquet(f"{root}/panel/municipality_id=2").inputFiles()) == files_of_2
    stages.write_stage(second, root, "panel")
    assert stages.read_stage(spark, root, "panel").count() == 2


def test_read_prunes_partitions_and_keeps_types(spark):
    root = work_dir(spark, "test-stages")
    stages.write_stage(spark.createDataFrame(_panel_rows(1, [10]) + _panel_rows(2, [20]), PANEL_SCHEMA), root, "panel")
    df = stages.read_stage(spark, root, "panel", ids=[2])
    assert df.schema == PANEL_SCHEMA
    assert [r.unit_id for r in df.collect()] == [20]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "municipality_id" in plan
    assert stages.read_stage(spark, work_dir(spark, "never-written"), "panel").count() == 0


def test_a_large_municipality_is_sorted_by_many_tasks(spark, monkeypatch):
    root = work_dir(spark, "test-stages")
    monkeypatch.setattr(stages, "TASK_ROWS", 50)
    rows = [B.case(521880, 2000000.0 + i, 201401 + i % 50) for i in range(400)] + [B.case(521881, 2000001.0, 201401)]
    clean = build.clean_notifications(B.notifications(spark, rows))
    stages.write_stage(clean, root, "clean")
    stored = stages.read_stage(spark, root, "clean")
    assert sorted(map(str, stored.collect())) == sorted(map(str, clean.collect()))
    assert max(r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()) < 100


def test_clean_stage_keeps_accents_utf8(spark):
    root = work_dir(spark, "test-stages")
    # Made-up classification text with accents, to check the text round trip.
    rows = [B.case(521880, 2000001.0, 201401, classification="Dengue grave: São João")]
    clean = build.clean_notifications(B.notifications(spark, rows))
    stages.write_stage(clean, root, "clean")
    assert stages.read_stage(spark, root, "clean").first().CLASSI_FIN == "Dengue grave: São João"
    stages.write_stage(clean, root + "-csv", "clean", fmt="csv")
    assert stages.read_stage(spark, root + "-csv", "clean", fmt="csv").first().CLASSI_FIN == "Dengue grave: São João"


def test_csv_scan_round_trip_and_rejects_bad_files(spark, tmp_path):
    # Made-up rows with accented text and padded codes.
    rows = [B.case(521880, 5126770.0, 201401, disease=" A90", classification="Descartado ção"),
            B.case(521880, None, None, disease="A92", classification=None)]
    raw = B.notifications(spark, rows)
    path = str(tmp_path / "extract")
    write_notifications_csv(raw, path)
    back = scan_notifications(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "x.csv").write_text("ID_AGRAVO,SEM_NOT\nA90,201401\n", encoding="latin-1")
    with pytest.raises(Exception):
        scan_notifications(spark, str(bad)).collect()


@pytest.mark.parametrize("use", [lambda df: df.count(), lambda df: df.select("ID_MUNICIP").collect()])
def test_one_unfit_value_rejects_the_file_for_every_use(spark, tmp_path, use):
    path = tmp_path / "extract"
    write_notifications_csv(B.notifications(spark, [B.case(521880, 5126770.0, 201401)] * 20).coalesce(1), str(path))
    text = next(path.glob("part-*")).read_text(encoding="latin-1")
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "x.csv").write_text(text.replace("201401", "2014w1", 1), encoding="latin-1")  # made-up corruption
    with pytest.raises(Exception):
        use(scan_notifications(spark, str(bad)))


def test_clean_build_reports_rows_per_municipality(spark):
    root = work_dir(spark, "test-clean")
    munis = B.municipalities(spark, [521880, 520870])
    raw = B.notifications(spark, [B.case(m, u, 201401) for m, u in [(521880, 2000001.0), (521880, 5.0), (520870, 2000001.0), (520870, None), (1, 2000001.0)]])
    found = build.build_clean(raw, munis, root).collect()
    assert sorted((r.municipality_id, r.notifications) for r in found) == [(520870, 1), (521880, 2)]
    assert build.build_clean(raw, munis, root, [520870]).count() == 3


def test_build_skips_stored_and_resume_is_idempotent(spark):
    root = work_dir(spark, "test-build")
    raw = B.notifications(spark, B.edge_rows())
    munis = B.municipalities(spark, [521880, 520870])
    registry = spark.createDataFrame([], HEALTH_UNITS_SCHEMA)
    geocodes = spark.createDataFrame([], GEOCODES_SCHEMA)
    first = build.build_city_results(raw, munis, registry, geocodes, root, ids=[520870])
    assert {r.municipality_id for r in first.collect()} == {520870}
    files = set(spark.read.parquet(f"{root}/panel/municipality_id=520870").inputFiles())
    written = build.resume_city_build(raw, munis, registry, geocodes, root)
    assert sorted(map(tuple, written.collect())) == [(521880, "clean"), (521880, "counts"), (521880, "panel")]
    assert set(spark.read.parquet(f"{root}/panel/municipality_id=520870").inputFiles()) == files
    assert build.resume_city_build(raw, munis, registry, geocodes, root).count() == 0
    assert stages.read_stage(spark, root, "panel").count() == 850 + 424


def test_incremental_merge_equals_rebuild(spark):
    root = work_dir(spark, "test-merge")
    rows = []
    for extract, n in ((1, 3), (2, 2), (3, 4)):
        for i in range(n):
            r = B.case(521880, 2000000.0 + i % 2, 201401 + extract % 2)
            r["EXTRACT_ID"] = extract
            r["RECEIVED_AT"] = dt.datetime(2021, 1, extract)
            rows.append(r)
    raw = B.notifications(spark, rows)
    munis = B.municipalities(spark, [521880])
    build.merge_extracts(spark, root, raw.where("EXTRACT_ID = 1"), munis)
    build.merge_extracts(spark, root, raw.where("EXTRACT_ID = 2"), munis)
    build.merge_extracts(spark, root, raw.where("EXTRACT_ID = 2"), munis)
    got = build.merge_extracts(spark, root, raw.where("EXTRACT_ID >= 2"), munis)
    want = build.unit_week_counts(build.clean_notifications(raw, munis))
    assert sorted(got.collect()) == sorted(want.collect())


def test_merge_takes_extracts_in_any_order_into_a_built_stage(spark):
    root = work_dir(spark, "test-merge-order")
    rows = []
    for extract in (1, 3, 2, 4):
        for city in (521880, 520870)[: 1 + extract % 2]:
            r = B.case(city, 2000000.0, 201401)
            r["EXTRACT_ID"], r["RECEIVED_AT"] = extract, dt.datetime(2021, 1, extract)
            rows += [r, dict(r)]
    raw, munis = B.notifications(spark, rows), B.municipalities(spark, [521880, 520870])
    stages.write_stage(build.unit_week_counts(build.clean_notifications(raw.where("EXTRACT_ID = 1"), munis)), root, "counts")
    for extract in (1, 3, 2, 3, 4, 2):
        build.merge_extracts(spark, root, raw.where(f"EXTRACT_ID = {extract}"), munis, built_upto=1)
    got = {r.municipality_id: r.cases for r in stages.read_stage(spark, root, "counts").collect()}
    assert got == {521880: 8, 520870: 4}


def test_quarantine_without_rejected_rows_is_empty(spark):
    root = work_dir(spark, "test-quarantine")
    munis = B.municipalities(spark, [521880])
    good, bad = B.case(521880, 2000000.0, 201401), B.case(521880, None, 201401)
    assert build.quarantine_and_clean(B.notifications(spark, [good, bad]), munis, root).count() == 1
    assert build.quarantine_and_clean(B.notifications(spark, [good]), munis, root).count() == 0


def test_dashboard_city_alone_equals_city_among_others(spark):
    from sentinela.plans.dashboard import load_city_dashboard

    root = work_dir(spark, "test-dashboard")
    raw = B.notifications(spark, B.edge_rows() + B.sample_rows())
    munis = B.municipalities(spark, [521880, 520870])
    registry = spark.createDataFrame([], HEALTH_UNITS_SCHEMA)
    geocodes = spark.createDataFrame([], GEOCODES_SCHEMA)
    build.build_city_results(raw, munis, registry, geocodes, root)
    both = load_city_dashboard(spark, root, munis, geocodes)
    alone = load_city_dashboard(spark, root, munis, geocodes, ids=[520870])
    assert sorted(alone.map.collect()) == sorted(both.map.where("municipality_id = 520870").collect())
    assert sorted(alone.channel.collect()) == sorted(both.channel.where("municipality_id = 520870").collect())
    assert alone.map.count() == 424


def test_first_arrival_wins_without_sorting(spark):
    from sentinela.operators.clean import dedupe_resent_notifications

    rows = []
    for extract, day in ((5, 3), (7, 2), (6, 2), (9, 4)):
        r = B.case(521880, None, 201401)
        r["EXTRACT_ID"], r["RECEIVED_AT"] = extract, dt.datetime(2021, 1, day, 1, 2, 3, 4)
        rows.append(r)
    found = dedupe_resent_notifications(B.notifications(spark, rows))
    assert [(r.EXTRACT_ID, r.RECEIVED_AT) for r in found.collect()] == [(6, dt.datetime(2021, 1, 2, 1, 2, 3, 4))]
    assert "SortAggregate" not in found._jdf.queryExecution().toString()


def test_merged_extracts_are_listed_by_municipality(spark):
    fresh = spark.createDataFrame([(1, 5), (1, 5), (1, 4), (2, 5)], "ID_MUNICIP long, EXTRACT_ID long")
    known = spark.createDataFrame([(1, [1, 2]), (3, [1])], "ID_MUNICIP long, merged_extracts array<long>")
    found = build.merged_after(fresh, known)
    assert sorted(map(tuple, found.collect())) == [(1, [1, 2, 4, 5]), (2, [5])]
