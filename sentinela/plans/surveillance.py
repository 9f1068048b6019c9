"""Jobs that watch the epidemic: forecasts, nowcasts, outbreaks, and the state of the data.

Like ``sentinela.plans.jobs``, each takes ``(spark, root)``, reads whole tables under
``root`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.operators import clusters, drift, forecast, nowcast, reproduction, risk, scan_statistic, seasonal
from sentinela.operators.clean import accepted_notifications, clean_notifications
from sentinela.operators.counts import filter_valid_units, unit_week_counts
from sentinela.operators.geo import city_center
from sentinela.plans import build, channel
from sentinela.session import checkpoint_root
from sentinela.sources.tables import read_table

#: The day that nowcasts and cluster scans look back from when none is given.
DEFAULT_AS_OF = dt.date(2016, 4, 3)


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    return accepted_notifications(read_table(spark, root, "notifications"), read_table(spark, root, "municipalities"))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    clean = clean_notifications(read_table(spark, root, "notifications"), read_table(spark, root, "municipalities"))
    return filter_valid_units(unit_week_counts(clean).checkpoint())


def unit_case_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups of neighboring units that all had more cases than usual in one week, for every week."""
    valid = _valid(spark, root)
    points = build.unit_points(valid, *(read_table(spark, root, t) for t in ("municipalities", "health_units", "geocodes")))
    return clusters.unit_clusters(clusters.units_above_mean(valid, seasonal.seasonal_mean_from_counts(valid), points))


def nowcast_recent_weeks(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cases of the year before ``as_of`` as then reported, and as expected once all have arrived."""
    return nowcast.nowcast(_accepted(spark, root), as_of)


def space_time_scan(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Groups of nearby municipalities with more recent cases before ``as_of`` than chance explains."""
    centers = city_center(read_table(spark, root, "municipalities"), read_table(spark, root, "geocodes"))
    return scan_statistic.space_time_clusters(_accepted(spark, root), centers, as_of)


def hospitalization_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    """Which existing conditions, age and sex go with hospital admission, each adjusted for the others."""
    return risk.hospitalization_risk_factors(read_table(spark, root, "notifications"))


def forecast_weekly_cases(spark: SparkSession, root: str) -> DataFrame:
    """Cases and four-week-ahead forecasts of every municipality, past weeks included."""
    return forecast.forecast_weekly_cases(seasonal.weekly_totals_from_counts(_valid(spark, root)))


def reproduction_number(spark: SparkSession, root: str) -> DataFrame:
    """New cases that each case leads to, per municipality and week of onset."""
    return reproduction.reproduction_number(_accepted(spark, root))


def extract_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How each weekly extract's coded columns differ from all earlier extracts."""
    return drift.extract_drift(read_table(spark, root, "notifications"))


def residence_endemic_channel(spark: SparkSession, root: str) -> DataFrame:
    """The endemic channel by municipality of residence."""
    return channel.residence_channel(read_table(spark, root, "notifications"), read_table(spark, root, "municipalities"))


def incidence_endemic_channel(spark: SparkSession, root: str) -> DataFrame:
    """The endemic channel in weekly cases per 100,000 inhabitants."""
    municipalities = read_table(spark, root, "municipalities")
    return channel.incidence_channel(channel.city_channel(read_table(spark, root, "notifications"), municipalities), municipalities)
