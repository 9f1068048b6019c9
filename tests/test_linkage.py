"""Record linkage on planted corrections; all notifications are made up."""

import datetime as dt
import random

from builders import notifications

from pyspark.sql import functions as F

from sentinela.operators import linkage
from sentinela.operators.linkage import GROUPS, link_notifications


def made_up_rows(n):
    rng = random.Random(12)
    codes = [c for g in ("symptoms", "conditions", "tests", "background") for c in GROUPS[g]]
    day = lambda: dt.date(2014, 1, 1) + dt.timedelta(days=rng.randrange(700))
    rows = []
    for i in range(n):
        row = {"ID_MUNICIP": rng.choice([1, 2]), "ID_UNIDADE": float(rng.randrange(9)), "DT_SIN_PRI": day(), "DT_NASC": rng.choice([day(), None]), "CS_SEXO": rng.choice([1, 2]),
               "NU_IDADE_N": 4000.0 + rng.randrange(90), "ID_MN_RESI": rng.randrange(5), "DT_INVEST": day(), **{c: rng.choice([1.0, 2.0, 9.0]) for c in codes}}
        row["DT_NOTIFIC"] = row["DT_SIN_PRI"] + dt.timedelta(days=rng.randrange(5))
        rows.append((i, i, row))
        if i % 10 == 0:
            edits = [{"DT_SIN_PRI": row["DT_SIN_PRI"] - dt.timedelta(days=2), "CLASSI_FIN": "Dengue"}, {"FEBRE": None, "ID_UNIDADE": 3.0}, {"NU_IDADE_N": None, "DT_NASC": day()}]
            rows.append((n + i, i, {**row, **edits[i // 10 % 3]}))
    return rows


def table(spark, rows):
    ids = {float(k): r for k, r in enumerate(rows)}
    keyed = notifications(spark, [{**r[2], "COMUNINF": 1.0, "EXTRACT_ID": k} for k, r in enumerate(rows)])
    names = spark.createDataFrame([(int(k), r[0], r[1]) for k, r in ids.items()], "EXTRACT_ID long, record_id long, source_id long")
    return keyed.join(names, "EXTRACT_ID")


def test_corrected_copies_are_linked_and_others_are_not(spark):
    found = link_notifications(table(spark, made_up_rows(1500)))
    copies = found.where("record_id <> source_id")
    assert copies.where("notification_id = source_id").count() >= 0.9 * copies.count() > 0
    assert found.where(F.col("notification_id") != F.col("source_id")).where("record_id = source_id").count() == 0


def test_records_without_partners_and_empty_tables(spark):
    rows = table(spark, made_up_rows(1)[:1] + [(7, 7, {"ID_MUNICIP": 1}), (8, 8, {"ID_MUNICIP": 1})])
    assert {(r.record_id, r.notification_id) for r in link_notifications(rows).collect()} == {(0, 0), (7, 7), (8, 8)}
    assert link_notifications(rows.limit(0)).collect() == []


def test_large_municipalities_are_linked_like_small_ones(spark, monkeypatch):
    rows = table(spark, made_up_rows(300))
    links = lambda: {(r.record_id, r.notification_id) for r in link_notifications(rows).collect()}
    small = links()
    monkeypatch.setattr(linkage, "TASK_RECORDS", 10)
    assert links() == small and any(a != b for a, b in small)


def test_records_are_shuffled_once_for_all_blocks(spark):
    coded = linkage.coded_records(table(spark, made_up_rows(50)))[0]
    plan = linkage.candidate_pairs(coded)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
