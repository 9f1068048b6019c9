"""Map-ready views of the panel: classes, marker scale, city center, hotspots."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions.markers import classify_vs_mean, floor_cases
from sentinela.operators.geo import city_center
from sentinela.operators.panel import slice_week
from sentinela.operators.seasonal import attach_seasonal_mean, endemic_channel, weekly_totals
from sentinela.schema import MUNICIPALITY, PANEL_COLUMNS, UNIT, YEAR_WEEK
from sentinela.sources.stages import read_stage


def marker_scale(panel: DataFrame) -> DataFrame:
    """Largest marker size per municipality-week: 4 if every unit shares one
    previous-week size, else 15.  min == max avoids a distinct aggregation."""
    same = F.min("prev_cases") == F.max("prev_cases")
    return panel.groupBy(MUNICIPALITY, YEAR_WEEK).agg(F.when(same, 4).otherwise(15).cast("int").alias("marker_scale"))


def classify_panel(panel: DataFrame, factor: float = 1.0, means: DataFrame | None = None) -> DataFrame:
    """``panel`` with seasonal mean and the below/above class (a tie is below)."""
    with_mean = attach_seasonal_mean(panel, means)
    return with_mean.withColumn("level", classify_vs_mean(F.col("cases"), F.col("seasonal_mean"), factor))


def classified_panel(panel: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """The panel with seasonal mean, class and floored count, as a loaded city holds it."""
    return classify_panel(panel, means=means).select(
        *PANEL_COLUMNS, "seasonal_mean", "level", floor_cases(F.col("cases")).alias("cases_floor")
    )


def map_snapshot(panel: DataFrame, year: int, week: int, centers: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """One year-week's units with point, cases, previous-week size, class, scale and center.

    The seasonal mean of a week of year needs only panel rows of that week,
    so the week filter reaches the scan (or ``means`` supplies it); the
    year-week slice is taken from the panel, whose previous-week sizes were
    computed before slicing.
    """
    if means is None:
        same_week = panel.where(F.col("week") == week)
        means = same_week.groupBy(MUNICIPALITY).agg(F.avg(F.col("cases").cast("double")).alias("seasonal_mean"))
    else:
        means = means.where(F.col("week") == week).select(MUNICIPALITY, "seasonal_mean")
    rows = slice_week(panel, year, week)
    scale = marker_scale(rows)
    out = rows.join(means, MUNICIPALITY, "left").join(scale, [MUNICIPALITY, YEAR_WEEK], "left")
    out = out.join(centers.select(MUNICIPALITY, "center_lat", "center_lon"), MUNICIPALITY, "left")
    return out.select(
        MUNICIPALITY, UNIT, YEAR_WEEK, "lat", "lon", "cases", "prev_cases", "seasonal_mean",
        classify_vs_mean(F.col("cases"), F.col("seasonal_mean")).alias("level"),
        "marker_scale", "center_lat", "center_lon",
    )


def unit_hotspots_top_k(panel: DataFrame, k: int = 5) -> DataFrame:
    """Per municipality-week, the ``k`` units with most cases (ties by unit id).

    Units without cases are never listed, so counts with points do as well as a panel.
    Spark pushes the rank limit below the shuffle (window group limit), so
    each task forwards at most ``k`` rows per municipality-week.
    """
    w = Window.partitionBy(MUNICIPALITY, YEAR_WEEK).orderBy(F.col("cases").desc(), F.col(UNIT).asc())
    ranked = panel.where(F.col("cases") > 0).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        MUNICIPALITY, YEAR_WEEK, F.col("rank").cast("int").alias("rank"), UNIT, "cases", "lat", "lon"
    )


@dataclass(frozen=True)
class Dashboard:
    """What the dashboard holds for the chosen municipalities."""

    map: DataFrame
    channel: DataFrame


def load_city_dashboard(
    spark: SparkSession, root: str, municipalities: DataFrame, geocodes: DataFrame,
    ids=None, method: str = "carling",
) -> Dashboard:
    """Read chosen municipalities' stored panel into the map table and its channel.

    Only the chosen partitions are read.  Every statistic uses a
    municipality's whole stored panel, so one municipality gives the same
    result alone as with others.
    """
    panel = read_stage(spark, root, "panel", ids)
    classified = classified_panel(panel)
    centers = city_center(municipalities, geocodes)
    map_table = classified.join(marker_scale(panel), [MUNICIPALITY, YEAR_WEEK], "left").join(
        centers, MUNICIPALITY, "left"
    ).select(*classified.columns, "marker_scale", "center_lat", "center_lon")
    channel = endemic_channel(weekly_totals(panel), method=method)
    return Dashboard(map=map_table, channel=channel)
