"""Forecast of weekly cases: the level of the last known weeks times the usual growth of the season.

How cases usually grow into a week of year is read from earlier years: the cases around that
week against those of the weeks the forecast starts from.  A municipality with few cases
leans on the growth of the whole country.  Every forecast is made from the weeks known
then, so those for past weeks show how good the method is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.operators.panel import DEFAULT_YEARS, WEEKS_PER_YEAR, in_calendar
from sentinela.schema import MUNICIPALITY, YEAR_WEEK

AHEAD = 4
LEVEL_WEEKS = 4
#: Weeks on either side that count as the same season.
AROUND = 2
#: A municipality's own growth weighs as much as the country's at this many cases a week.
COUNTRY_WEIGHT = 20.0


def forecast_weekly_cases(
    totals: DataFrame, first_week: int = 201801, ahead: int = AHEAD, years: tuple[int, int] = DEFAULT_YEARS, weeks: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Cases and forecast of every municipality and week from ``first_week`` on, and for the ``ahead`` weeks to come.

    ``totals`` are the weekly totals, without gaps in the calendar of ``years``; weeks outside it
    are passed over.  A forecast rests on weeks at least ``ahead`` places before its own.
    It is a whole number, as that misses small counts by less.  ``cases`` is null for
    the weeks to come.
    """
    if not 1 <= ahead <= weeks - 2 * AROUND - 1:
        raise ValueError(f"cannot forecast {ahead} weeks ahead")
    known = totals.where(in_calendar(F.col(YEAR_WEEK), years, weeks)).select(MUNICIPALITY, "year", "week", F.col("cases").cast("long").alias("cases"))
    coming = known.select(MUNICIPALITY).distinct().select(
        MUNICIPALITY, F.lit(years[1] + 1).alias("year"), F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("week"), F.lit(None).cast("long").alias("cases"))

    in_order = Window.partitionBy(MUNICIPALITY).orderBy("year", "week")
    mean = lambda first, last: F.coalesce(F.sum("cases").over(in_order.rowsBetween(first, last)), F.lit(0)) / (last - first + 1)
    earlier = Window.partitionBy(MUNICIPALITY, "week").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.row_number().over(in_order) >= ahead + LEVEL_WEEKS
    rows = known.unionByName(coming).select(
        "*", mean(1 - ahead - LEVEL_WEEKS, -ahead).alias("level"), F.when(whole, mean(-AROUND, AROUND)).alias("season"), whole.alias("whole"))
    rows = rows.select(
        MUNICIPALITY, "year", "week", "cases", "level", F.coalesce(F.sum("season").over(earlier), F.lit(0.0)).alias("after"),
        F.coalesce(F.sum(F.when(F.col("whole"), F.col("level"))).over(earlier), F.lit(0.0)).alias("before")).where(F.col("year") * 100 + F.col("week") >= first_week)
    country = rows.groupBy("year", "week").agg(((F.sum("after") + 1) / (F.sum("before") + 1)).alias("growth"))
    growth = (F.col("after") + COUNTRY_WEIGHT * F.col("growth")) / (F.col("before") + COUNTRY_WEIGHT)
    return rows.join(F.broadcast(country), ["year", "week"]).select(  # one row per calendar week
        MUNICIPALITY, (F.col("year") * 100 + F.col("week")).cast("int").alias(YEAR_WEEK), "cases", F.round(F.col("level") * growth).alias("forecast"))
