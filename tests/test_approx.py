import os

from pyspark.sql import functions as F

from sentinela.plans import jobs


def test_active_units_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = jobs.approx_active_units(spark, root)
    exact = jobs.filter_valid_units(spark, root).groupBy("municipality_id", "year_week").agg(F.count("*").alias("n"))
    joined = exact.join(approx, ["municipality_id", "year_week"], "full")
    assert joined.where(F.col("n").isNull() | F.col("active_units").isNull()).count() == 0
    assert joined.where(F.abs(F.col("active_units") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_heavy_units_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    valid = jobs.filter_valid_units(spark, root)
    n = valid.agg(F.sum("cases")).first()[0]
    exact = {(r[0], r[1]): r[2] for r in valid.groupBy("municipality_id", "unit_id").agg(F.sum("cases")).collect()}
    got = {(r.municipality_id, r.unit_id): r.est_cases for r in jobs.approx_heavy_units(spark, root).collect()}
    for key, c in exact.items():
        if c > 0.005 * n:
            assert key in got
        if c < 0.0025 * n:
            assert key not in got
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
