"""The weekly update of the stored stages against a build from scratch (all rows are made up)."""

import os
import random
from collections import Counter

import pytest
from builders import municipalities, notifications

from sentinela.plans import refresh
from sentinela.plans.build import build_city_results
from sentinela.schema import GEOCODES_SCHEMA, HEALTH_UNITS_SCHEMA
from sentinela.session import checkpoint_root
from sentinela.sources.stages import read_stage

CITIES = [520001, 520002, 520003, 520004]


def rows(extracts, seed, cities=CITIES):
    rng = random.Random(seed)
    return [{
        "ID_MUNICIP": rng.choice(cities), "ID_UNIDADE": rng.choice([2000001.0, 2000002.0, 2000003.0, 77.0, 9.0, None]),
        "SEM_NOT": rng.choice([201401, 201402, 201530, 202101, None]), "ID_AGRAVO": "A90", "EXTRACT_ID": rng.choice(extracts),
    } for _ in range(60)]


@pytest.fixture
def case(spark, tmp_path):
    checkpoint_root(spark)
    munis = municipalities(spark, CITIES)
    lookups = (spark.createDataFrame([], HEALTH_UNITS_SCHEMA), spark.createDataFrame([], GEOCODES_SCHEMA))
    old, new = rows([1, 2, 3], 1), rows([5, 4, 9], 2, CITIES[:2]) + [{"ID_MUNICIP": 999999, "ID_UNIDADE": 2000001.0, "SEM_NOT": 201401, "EXTRACT_ID": 5}]
    root = str(tmp_path / "stages")
    build_city_results(notifications(spark, old), munis, *lookups, root)
    update = lambda extra=(): refresh.refresh_city_results(spark, root, notifications(spark, [*old, *new, *extra]), munis, *lookups, built_upto=3)

    def stored(where):
        return {stage: Counter(map(tuple, read_stage(spark, where, stage).collect())) for stage in ("clean", "counts", "panel")}

    def rebuilt(extra=()):
        other = str(tmp_path / f"scratch{len(extra)}")
        build_city_results(notifications(spark, [*old, *new, *extra]), munis, *lookups, other)
        return stored(other)

    return root, new, update, stored, rebuilt


def files(root):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(root) for name in names if f"{os.sep}taken_extracts" not in at and not name.startswith(("_", "."))}


def test_update_equals_a_build_from_scratch(spark, case):
    root, new, update, stored, rebuilt = case
    before = files(root)
    report = {r.municipality_id: r for r in update().collect()}
    assert stored(root) == rebuilt()
    usable = [r for r in new if r["ID_MUNICIP"] in CITIES and r["ID_UNIDADE"] not in (None, 9.0)]
    assert set(report) == {r["ID_MUNICIP"] for r in usable}
    for city, found in report.items():
        mine = [r for r in usable if r["ID_MUNICIP"] == city]
        weeks = [r["SEM_NOT"] for r in mine if r["SEM_NOT"] and r["ID_UNIDADE"] > 1e6]
        assert tuple(found)[1:] == (len(mine), len(weeks), len(set(weeks)), min(weeks))
    after = files(root)
    untouched = {f for f in before if "520003" in f or "520004" in f}
    assert untouched and all(after.get(f) == before[f] for f in untouched)

    assert update().collect() == [] and files(root) == after
    late = [{"ID_MUNICIP": 520003, "ID_UNIDADE": 50.0, "SEM_NOT": None, "EXTRACT_ID": 7}]
    assert [tuple(r) for r in update(late).collect()] == [(520003, 1, 0, 0, None)]
    assert stored(root) == rebuilt(late)


@pytest.mark.parametrize("step", ["counts", "panel"])
def test_interrupted_update_is_made_good(spark, case, monkeypatch, step):
    root, _, update, stored, rebuilt = case
    write = refresh.write_stage

    def failing(df, root, stage, **options):
        if stage == step:
            raise OSError("made-up failure")
        write(df, root, stage, **options)

    monkeypatch.setattr(refresh, "write_stage", failing)
    with pytest.raises(OSError):
        update()
    monkeypatch.setattr(refresh, "write_stage", write)
    assert update().count() == 2
    assert stored(root) == rebuilt()
    assert update().collect() == []
