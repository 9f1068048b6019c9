"""The gap-free unit-by-week panel.

Per municipality the panel holds every valid unit times every week of the
fixed calendar (years x weeks 1-53), plus any observed week outside the
calendar.  The calendar is the only side ever broadcast: its size is
``years * weeks`` rows whatever the data volume.  Units are only ever paired
with weeks of their own municipality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions.markers import size_bucket
from sentinela.functions.weeks import make_year_week, split_week, split_year
from sentinela.schema import MUNICIPALITY, PANEL_COLUMNS, UNIT, YEAR_WEEK

DEFAULT_YEARS = (2013, 2020)
WEEKS_PER_YEAR = 53
KEY = [MUNICIPALITY, UNIT, YEAR_WEEK]


def calendar(spark: SparkSession, years: tuple[int, int] = DEFAULT_YEARS, weeks: int = WEEKS_PER_YEAR) -> DataFrame:
    """Every (year, week) of the calendar, first and last year inclusive."""
    first, last = years
    if last < first or weeks < 1:
        raise ValueError(f"empty calendar: years={years}, weeks={weeks}")
    n = (last - first + 1) * weeks
    ids = spark.range(0, n, numPartitions=1)
    year = (F.lit(first) + F.floor(F.col("id") / weeks)).cast("int")
    week = (F.col("id") % weeks + 1).cast("int")
    return ids.select(year.alias("year"), week.alias("week")).select(
        "year", "week", make_year_week(F.col("year"), F.col("week")).alias(YEAR_WEEK)
    )


def in_calendar(year_week: Column, years: tuple[int, int] = DEFAULT_YEARS, weeks: int = WEEKS_PER_YEAR) -> Column:
    """Whether a YYYYWW code lies inside the calendar."""
    y, w = split_year(year_week), split_week(year_week)
    return y.between(years[0], years[1]) & w.between(1, weeks)


def panel_units(valid: DataFrame) -> DataFrame:
    """Distinct (municipality, unit) of the valid counts: the panel's unit axis."""
    return valid.select(MUNICIPALITY, UNIT).distinct()


def calendar_grid(units: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, weeks: int = WEEKS_PER_YEAR) -> DataFrame:
    """Every unit times every calendar week: ``years * weeks`` rows per unit."""
    cal = calendar(units.sparkSession, years, weeks)
    return units.crossJoin(F.broadcast(cal)).select(MUNICIPALITY, UNIT, "year", "week", YEAR_WEEK)


def _extra_weeks(valid: DataFrame, years: tuple[int, int], weeks: int) -> DataFrame:
    """Observed weeks of each municipality that fall outside the calendar."""
    return valid.where(~in_calendar(F.col(YEAR_WEEK), years, weeks)).select(MUNICIPALITY, YEAR_WEEK).distinct()


def panel_keys(valid: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, weeks: int = WEEKS_PER_YEAR) -> DataFrame:
    """(municipality, unit, year_week) of the complete panel.

    Calendar weeks come from a broadcast cross product; weeks outside the
    calendar are joined to the units of the same municipality only.
    """
    units = panel_units(valid)
    grid = calendar_grid(units, years, weeks).select(*KEY)
    extra = units.join(_extra_weeks(valid, years, weeks), MUNICIPALITY).select(*KEY)
    return grid.unionByName(extra)


def densify_observed(valid: DataFrame) -> DataFrame:
    """Every observed unit times every observed week of the same municipality.

    ``cases`` is null where the pair has no count.
    """
    units = panel_units(valid)
    weeks = valid.select(MUNICIPALITY, YEAR_WEEK).distinct()
    grid = units.join(weeks, MUNICIPALITY)
    return grid.join(valid.select(*KEY, "cases"), KEY, "left").select(*KEY, "cases")


def complete_panel(valid: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, weeks: int = WEEKS_PER_YEAR) -> DataFrame:
    """Gap-free unit-week counts; absent weeks count 0, weeks outside the calendar kept."""
    keys = panel_keys(valid, years, weeks)
    joined = keys.join(valid.select(*KEY, "cases"), KEY, "left")
    return joined.select(
        *KEY,
        split_year(F.col(YEAR_WEEK)).alias("year"),
        split_week(F.col(YEAR_WEEK)).alias("week"),
        F.coalesce(F.col("cases"), F.lit(0).cast("long")).alias("cases"),
    )


def previous_week_cases(panel: DataFrame, floor: int = 1) -> DataFrame:
    """``prev_cases``: the unit's cases on its previous panel row, 0 if none, floored.

    The window is one unit's history (a few hundred rows), so no window
    partition grows with the data.  It runs across year ends and through
    weeks outside the calendar.
    """
    w = Window.partitionBy(MUNICIPALITY, UNIT).orderBy(YEAR_WEEK)
    prev = F.lag(F.col("cases"), 1, 0).over(w)
    return panel.withColumn("prev_cases", F.greatest(prev, F.lit(floor)).cast("long"))


def unit_week_panel(
    valid: DataFrame,
    points: DataFrame | None = None,
    years: tuple[int, int] = DEFAULT_YEARS,
    weeks: int = WEEKS_PER_YEAR,
) -> DataFrame:
    """The map-ready panel: complete counts, size bucket, previous-week size, unit point.

    ``points`` has one row per (municipality, unit) with ``lat`` and ``lon``;
    units without a point keep null coordinates.
    """
    panel = complete_panel(valid, years, weeks).withColumn("size_bucket", size_bucket(F.col("cases")))
    panel = previous_week_cases(panel)
    if points is None:
        panel = panel.withColumn("lat", F.lit(None).cast("double")).withColumn("lon", F.lit(None).cast("double"))
    else:
        panel = panel.join(points.select(MUNICIPALITY, UNIT, "lat", "lon"), [MUNICIPALITY, UNIT], "left")
    return panel.select(*PANEL_COLUMNS)


def panel_week(
    valid: DataFrame, year: int, week: int, points: DataFrame | None = None,
    years: tuple[int, int] = DEFAULT_YEARS, weeks: int = WEEKS_PER_YEAR,
) -> DataFrame:
    """The rows of one year-week of ``unit_week_panel``, from the sparse counts alone.

    A row needs its week and the panel week before it, which may be one outside the
    calendar that only its municipality reported.  One aggregation by unit finds both.
    """
    this = year * 100 + week
    calendar_week = lambda code: years[0] <= code // 100 <= years[1] and 1 <= code % 100 <= weeks
    known = max((c for y in range(years[0], years[1] + 1) for c in range(y * 100 + 1, y * 100 + weeks + 1) if c < this), default=None)
    code = F.col(YEAR_WEEK)
    reported = valid.groupBy(MUNICIPALITY).agg(
        F.greatest(F.lit(known), F.max(F.when(code < this, code))).alias("_last"), F.coalesce(F.bool_or(code == this), F.lit(False)).alias("_this"))
    cases = lambda at: F.coalesce(F.sum(F.when(code == at, F.col("cases"))), F.lit(0)).cast("long")
    rows = valid.join(reported.where(F.col("_this") | F.lit(calendar_week(this))), MUNICIPALITY).groupBy(MUNICIPALITY, UNIT).agg(
        cases(F.lit(this)).alias("cases"), F.greatest(cases(F.col("_last")), F.lit(1)).cast("long").alias("prev_cases"))
    if points is None:
        rows = rows.withColumns({c: F.lit(None).cast("double") for c in ("lat", "lon")})
    else:
        rows = rows.join(points.select(MUNICIPALITY, UNIT, "lat", "lon"), [MUNICIPALITY, UNIT], "left")
    return rows.withColumns({
        YEAR_WEEK: F.lit(this), "year": F.lit(year), "week": F.lit(week), "size_bucket": size_bucket(F.col("cases"))}).select(*PANEL_COLUMNS)


def order_panel(panel: DataFrame) -> DataFrame:
    """The panel in stored order: municipality, unit, year-week ascending."""
    return panel.orderBy(MUNICIPALITY, UNIT, YEAR_WEEK)


def slice_week(panel: DataFrame, year: int, week: int) -> DataFrame:
    """Rows of one year-week; apply after every panel window has been computed."""
    return panel.where(F.col(YEAR_WEEK) == year * 100 + week)
