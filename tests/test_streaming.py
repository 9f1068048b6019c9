import datetime as dt

import builders as B
import pytest
from sentinela.operators.clean import clean_notifications
from sentinela.operators.counts import unit_week_counts
from sentinela.session import work_dir
from sentinela.sources.stages import read_stage, write_stage
from sentinela.streaming import notifications as S


def _extract(spark, extract, weeks):
    rows = []
    for w in weeks:
        r = B.case(521880, 2000001.0, w)
        r["EXTRACT_ID"] = extract
        r["RECEIVED_AT"] = dt.datetime(2021, 1, extract)
        rows.append(r)
    return B.notifications(spark, rows)


def test_counts_survive_restart_and_take_late_rows(spark):
    landing, out, ckpt = work_dir(spark, "landing"), work_dir(spark, "out"), work_dir(spark, "ckpt")
    munis = B.municipalities(spark, [521880])
    first = _extract(spark, 1, [201401, 201401, 201402])
    first.write.parquet(f"{landing}/e1")
    S.stream_unit_week_counts(spark, landing + "/*", munis, out, ckpt)
    # A late extract with rows for an old week, then a restart from the same checkpoint.
    second = _extract(spark, 2, [201401, 201301])
    second.write.parquet(f"{landing}/e2")
    S.stream_unit_week_counts(spark, landing + "/*", munis, out, ckpt)
    S.stream_unit_week_counts(spark, landing + "/*", munis, out, ckpt)
    got = sorted(S.read_counts_log(spark, out).collect())
    want = sorted(unit_week_counts(clean_notifications(first.unionByName(second), munis)).collect())
    assert got == want


def test_clean_stream_exactly_once(spark):
    landing, out, ckpt = work_dir(spark, "landing"), work_dir(spark, "out"), work_dir(spark, "ckpt")
    munis = B.municipalities(spark, [521880])
    a = _extract(spark, 1, [201401, 201401])
    a.write.parquet(f"{landing}/e1")
    S.stream_clean_notifications(spark, landing + "/*", munis, out, ckpt)
    b = _extract(spark, 2, [201402])
    b.write.parquet(f"{landing}/e2")
    S.stream_clean_notifications(spark, landing + "/*", munis, out, ckpt)
    S.stream_clean_notifications(spark, landing + "/*", munis, out, ckpt)
    got = S.read_clean_stream_output(spark, out)
    want = clean_notifications(a.unionByName(b), munis)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_clean_stream_adds_to_a_stored_stage_and_mends_a_begun_batch(spark, monkeypatch):
    landing, root, ckpt = work_dir(spark, "landing"), work_dir(spark, "stages"), work_dir(spark, "ckpt")
    munis = B.municipalities(spark, [521880])
    stored, landed = _extract(spark, 1, [201401, 201401]), _extract(spark, 2, [201402, 201403, 201403])
    write_stage(clean_notifications(stored, munis), root, "clean")
    landed.write.parquet(f"{landing}/e1")
    add = S.add_to_stage

    def failing(df, *args, **options):
        add(df.limit(2), *args, **options)
        raise OSError("made-up failure")

    monkeypatch.setattr(S, "add_to_stage", failing)
    with pytest.raises(Exception):
        S.stream_clean_notifications(spark, landing + "/*", munis, root, ckpt)
    monkeypatch.setattr(S, "add_to_stage", add)
    assert read_stage(spark, root, "clean").count() == 4
    S.stream_clean_notifications(spark, landing + "/*", munis, root, ckpt)
    want = clean_notifications(stored.unionByName(landed), munis)
    assert sorted(map(str, read_stage(spark, root, "clean").collect())) == sorted(map(str, want.collect()))
