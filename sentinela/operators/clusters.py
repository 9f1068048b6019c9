"""Local outbreaks: neighboring health units that all report more cases than usual in one week.

Units are linked within a radius, so a cluster can be longer than that.  Which points lie
near each other is found once for all weeks, on a grid of cubes so small that all
points in one are linked.  A cube thus stands for its units: links join cubes, and however
many units share a building or a block, they add no links among themselves.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.earth import chord_km, cube, great_circle_km
from sentinela.functions.markers import classify_vs_mean
from sentinela.functions.weeks import split_week
from sentinela.operators.components import connected_components
from sentinela.schema import MUNICIPALITY, UNIT, YEAR_WEEK
from sentinela.session import checkpoint_root

RADIUS_KM = 2.0


def units_above_mean(valid: DataFrame, means: DataFrame, points: DataFrame) -> DataFrame:
    """Unit-weeks with more cases than their seasonal mean and a known point.

    A unit without cases is never above the mean, so the sparse ``valid`` counts hold
    all such rows of the panel.  ``means`` has one row per municipality and week of year,
    ``points`` one per unit.
    """
    rows = valid.withColumn("week", split_week(F.col(YEAR_WEEK))).join(means, [MUNICIPALITY, "week"])
    rows = rows.where(classify_vs_mean(F.col("cases"), F.col("seasonal_mean")) == "above")
    located = points.where("lat is not null and lon is not null")
    return rows.join(located, [MUNICIPALITY, UNIT]).select(YEAR_WEEK, MUNICIPALITY, UNIT, "cases", "lat", "lon")


def near_places(places: DataFrame, radius_km: float, side_km: float) -> DataFrame:
    """Pairs of ``places`` (lat, lon, cube) in different cubes, at most ``radius_km`` apart, each pair once.

    The radius spans less than two cubes, so partners lie at most two cubes away.
    """
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    step = F.explode(F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip("xyz", s))) for s in steps)))
    sought = F.struct(*((F.col(f"cube.{k}") + F.col(f"step.{k}")).alias(k) for k in "xyz"))
    left = places.select("*", step.alias("step")).select("lat", "lon", F.col("cube").alias("left"), sought.alias("right"))
    right = places.select(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), F.col("cube").alias("right"))
    return left.join(right, "right").where(great_circle_km(*map(F.col, ("lat", "lon", "other_lat", "other_lon"))) <= radius_km)


def unit_clusters(rows: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """The rows of ``rows`` (as from ``units_above_mean``) that belong to a cluster, with its name and size.

    Two rows of one week are linked when their points are at most ``radius_km`` apart, whatever
    their municipalities.  A cluster is all that links connect; rows without a link are left
    out.  It is named by its smallest municipality, then unit; ``cluster_units`` counts
    its rows and ``cluster_cases`` their cases.
    """
    if radius_km <= 0:
        raise ValueError(f"radius_km must be positive, not {radius_km}")
    checkpoint_root(rows.sparkSession)
    side = chord_km(radius_km) / math.sqrt(3) * (1 - 1e-9)
    rows = rows.withColumn("cube", cube(F.col("lat"), F.col("lon"), side)).checkpoint()
    near = near_places(rows.select("lat", "lon", "cube").distinct(), radius_km, side)
    active = rows.select(YEAR_WEEK, "lat", "lon").distinct()
    links = (
        near.join(active, ["lat", "lon"])
        .join(active.toDF(YEAR_WEEK, "other_lat", "other_lon"), [YEAR_WEEK, "other_lat", "other_lon"])
        .select(F.struct(YEAR_WEEK, "left").alias("a"), F.struct(YEAR_WEEK, F.col("right").alias("left")).alias("b"))
    )
    found = connected_components(links.distinct())
    grouped = rows.withColumn("node", F.struct(YEAR_WEEK, F.col("cube").alias("left"))).join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    clusters = grouped.groupBy("component").agg(
        F.min(F.struct(MUNICIPALITY, UNIT)).alias("name"), F.count("*").alias("cluster_units"), F.sum("cases").alias("cluster_cases")
    ).where("cluster_units > 1")
    return grouped.join(clusters, "component").select(
        YEAR_WEEK, MUNICIPALITY, UNIT, "cases", "lat", "lon", F.col(f"name.{MUNICIPALITY}").alias("cluster_municipality_id"),
        F.col(f"name.{UNIT}").alias("cluster_unit_id"), "cluster_units", "cluster_cases")
