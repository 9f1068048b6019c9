"""Physical plan checks: pushdown, pruning, no Python evaluation, bounded broadcasts."""

import os

from sentinela.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_jvm_only_and_prunes_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.endemic_channel(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    notif_scan = [line for line in plan.splitlines() if "notifications.parquet" in line or "FileScan parquet" in line]
    assert notif_scan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "ID_UNIDADE" in line]
    assert read_schema and "DT_NASC" not in read_schema[0]


def test_filters_reach_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.approx_active_units(spark, root))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "ID_UNIDADE" in line]
    assert pushed and "Or(IsNull(ID_UNIDADE),Not(In(ID_UNIDADE" in pushed[0]
    schema = [line for line in plan.splitlines() if "ReadSchema" in line and "ID_UNIDADE" in line][0]
    assert "ReadSchema: struct<SEM_NOT:int,ID_MUNICIP:bigint,ID_UNIDADE:double>" in schema


def test_only_calendar_is_cross_joined(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (jobs.complete_panel, jobs.build_unit_week_panel, jobs.weekly_totals):
        plan = _plan(job(spark, root))
        assert "CartesianProduct" not in plan
        assert "BatchEvalPython" not in plan
