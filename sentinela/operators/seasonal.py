"""Weekly totals and the seasonal band (the endemic channel).

For every area and week of year the band is built from V, the weekly totals
of that week in every year.  V holds one value per year, so collecting it
into an array is bounded by the number of years, never by the data volume;
all statistics are then array expressions on that small sorted array.

Hinges split by value around the exact median, so values equal to the
median fall in both halves.  This is not an interpolated percentile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.weeks import split_week, split_year
from sentinela.operators.panel import DEFAULT_YEARS, WEEKS_PER_YEAR
from sentinela.schema import MUNICIPALITY, YEAR_WEEK

TUKEY_K = 1.5
CARLING_N = 7
METHODS = ("carling", "tukey")


def carling_k(n: int = CARLING_N) -> float:
    """Carling's (2000) median-rule multiplier, (17.63n - 23.64) / (7.74n - 3.71)."""
    if n < 2:
        raise ValueError(f"Carling's rule needs n >= 2, got {n}")
    return (17.63 * n - 23.64) / (7.74 * n - 3.71)


def weekly_totals(panel: DataFrame) -> DataFrame:
    """Total cases per municipality and year-week of the panel, zero weeks included."""
    return panel.groupBy(MUNICIPALITY, YEAR_WEEK).agg(F.sum("cases").cast("long").alias("cases")).select(
        MUNICIPALITY,
        YEAR_WEEK,
        split_year(F.col(YEAR_WEEK)).alias("year"),
        split_week(F.col(YEAR_WEEK)).alias("week"),
        "cases",
    )


def calendar_weeks(years: tuple[int, int] = DEFAULT_YEARS, weeks: int = WEEKS_PER_YEAR) -> Column:
    """The calendar's YYYYWW codes as one array expression, in order."""
    first, last = years
    n = (last - first + 1) * weeks
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: ((F.lit(first) + F.floor(i / weeks)) * 100 + i % weeks + 1).cast("int"),
    )


def weekly_totals_from_counts(
    valid: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, weeks: int = WEEKS_PER_YEAR
) -> DataFrame:
    """The panel's weekly totals straight from the valid sparse counts, in one pass.

    Counts are summed per municipality-week, then gathered per municipality
    into a week -> cases map (at most one entry per observed week, so the
    group is bounded by the calendar, not by the data).  Exploding the
    union of the calendar and the observed weeks gives every week of the
    municipality's panel, zero where nothing was counted.  The input is read
    once: no distinct municipality list is taken from a second scan.
    """
    sums = valid.groupBy(MUNICIPALITY, YEAR_WEEK).agg(F.sum("cases").cast("long").alias("cases"))
    per_city = sums.groupBy(MUNICIPALITY).agg(
        F.map_from_entries(F.collect_list(F.struct(YEAR_WEEK, "cases"))).alias("obs")
    )
    all_weeks = F.array_union(calendar_weeks(years, weeks), F.map_keys(F.col("obs")))
    dense = per_city.select(MUNICIPALITY, "obs", F.explode(all_weeks).alias(YEAR_WEEK))
    return dense.select(
        MUNICIPALITY,
        YEAR_WEEK,
        split_year(F.col(YEAR_WEEK)).alias("year"),
        split_week(F.col(YEAR_WEEK)).alias("week"),
        F.coalesce(F.try_element_at(F.col("obs"), F.col(YEAR_WEEK)), F.lit(0).cast("long")).alias("cases"),
    )


def median_sorted(xs: Column) -> Column:
    """Median of a sorted, non-empty array: (a[(s-1) div 2] + a[s div 2]) / 2, zero-based."""
    s = F.size(xs)
    lo = F.element_at(xs, (F.floor((s - 1) / 2) + 1).cast("int"))
    hi = F.element_at(xs, (F.floor(s / 2) + 1).cast("int"))
    return (lo.cast("double") + hi.cast("double")) / 2


def hinges(xs: Column) -> tuple[Column, Column, Column]:
    """(q1, q2, q3) of a sorted array, the hinges split by value around q2."""
    q2 = median_sorted(xs)
    q1 = median_sorted(F.filter(xs, lambda x: x <= q2))
    q3 = median_sorted(F.filter(xs, lambda x: x >= q2))
    return q1, q2, q3


def fences(q1: Column, q2: Column, q3: Column, method: str = "carling", n: int = CARLING_N, k: float = TUKEY_K) -> tuple[Column, Column]:
    """(fence_lo, fence_hi); the low fence never goes below zero.

    'carling': centered on the median with Carling's multiplier for ``n``.
    'tukey': ``k`` interquartile ranges beyond the hinges.
    """
    r = q3 - q1
    if method == "carling":
        kc = F.lit(carling_k(n))
        return F.greatest(F.lit(0.0), q2 - kc * r), q2 + kc * r
    if method == "tukey":
        kt = F.lit(float(k))
        return F.greatest(F.lit(0.0), q1 - kt * r), q3 + kt * r
    raise ValueError(f"method must be one of {METHODS}, not {method!r}")


def whiskers(xs: Column, lo: Column, hi: Column) -> tuple[Column, Column]:
    """Smallest value >= lo and largest value <= hi (fences are inclusive)."""
    return (
        F.array_min(F.filter(xs, lambda x: x >= lo)).cast("long"),
        F.array_max(F.filter(xs, lambda x: x <= hi)).cast("long"),
    )


def _values_by_week(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.groupBy(*keys, "week").agg(F.array_sort(F.collect_list(F.col("cases").cast("long"))).alias("xs"))


def seasonal_band(totals: DataFrame, keys: Sequence[str] = (MUNICIPALITY,), n: int = CARLING_N, k: float = TUKEY_K) -> DataFrame:
    """One row per area and week: size of V, hinges, median, both fences and whiskers."""
    v = _values_by_week(totals, list(keys))
    q1, q2, q3 = hinges(F.col("xs"))
    v = v.select(*keys, "week", "xs", q1.alias("q1"), q2.alias("q2"), q3.alias("q3"))
    c_lo, c_hi = fences(F.col("q1"), F.col("q2"), F.col("q3"), "carling", n=n)
    t_lo, t_hi = fences(F.col("q1"), F.col("q2"), F.col("q3"), "tukey", k=k)
    v = v.select("*", c_lo.alias("carling_lo"), c_hi.alias("carling_hi"), t_lo.alias("tukey_lo"), t_hi.alias("tukey_hi"))
    cw_lo, cw_hi = whiskers(F.col("xs"), F.col("carling_lo"), F.col("carling_hi"))
    tw_lo, tw_hi = whiskers(F.col("xs"), F.col("tukey_lo"), F.col("tukey_hi"))
    return v.select(
        *keys,
        "week",
        F.size("xs").cast("int").alias("n_values"),
        "q1",
        "q2",
        "q3",
        "carling_lo",
        "carling_hi",
        "tukey_lo",
        "tukey_hi",
        cw_lo.alias("carling_whisker_lo"),
        cw_hi.alias("carling_whisker_hi"),
        tw_lo.alias("tukey_whisker_lo"),
        tw_hi.alias("tukey_whisker_hi"),
    )


def seasonal_min(totals: DataFrame) -> DataFrame:
    """q0: the smallest weekly total per municipality and week of year."""
    return totals.groupBy(MUNICIPALITY, "week").agg(F.min(F.col("cases").cast("long")).alias("q0"))


def seasonal_median(totals: DataFrame) -> DataFrame:
    """Exact median q2 of the weekly totals per municipality and week of year."""
    v = _values_by_week(totals, [MUNICIPALITY])
    return v.select(MUNICIPALITY, "week", median_sorted(F.col("xs")).alias("q2"))


def seasonal_hinges(totals: DataFrame) -> DataFrame:
    """q1, q2, q3 per municipality and week of year, split by value."""
    v = _values_by_week(totals, [MUNICIPALITY])
    q1, q2, q3 = hinges(F.col("xs"))
    return v.select(MUNICIPALITY, "week", q1.alias("q1"), q2.alias("q2"), q3.alias("q3"))


def _fence_table(totals: DataFrame, method: str, **kw) -> DataFrame:
    v = _values_by_week(totals, [MUNICIPALITY])
    q1, q2, q3 = hinges(F.col("xs"))
    v = v.select(MUNICIPALITY, "week", "xs", q1.alias("q1"), q2.alias("q2"), q3.alias("q3"))
    lo, hi = fences(F.col("q1"), F.col("q2"), F.col("q3"), method, **kw)
    return v.select(MUNICIPALITY, "week", "xs", lo.alias("fence_lo"), hi.alias("fence_hi"))


def tukey_fences(totals: DataFrame, k: float = TUKEY_K) -> DataFrame:
    """max(0, q1 - k*iqr) and q3 + k*iqr per municipality and week of year."""
    return _fence_table(totals, "tukey", k=k).drop("xs")


def carling_fences(totals: DataFrame, n: int = CARLING_N) -> DataFrame:
    """Median-centered fences max(0, q2 - k*iqr), q2 + k*iqr with Carling's k for ``n``."""
    return _fence_table(totals, "carling", n=n).drop("xs")


def seasonal_whiskers(totals: DataFrame, method: str = "carling", n: int = CARLING_N, k: float = TUKEY_K) -> DataFrame:
    """Observed totals nearest inside each fence, per municipality and week of year."""
    t = _fence_table(totals, method, n=n, k=k)
    lo, hi = whiskers(F.col("xs"), F.col("fence_lo"), F.col("fence_hi"))
    return t.select(MUNICIPALITY, "week", lo.alias("whisker_lo"), hi.alias("whisker_hi"))


CHANNEL_STATS = ["q1", "q3", "fence_lo", "fence_hi", "whisker_lo", "whisker_hi"]


def endemic_channel(
    totals: DataFrame,
    keys: Sequence[str] = (MUNICIPALITY,),
    year: int | None = None,
    method: str = "carling",
    n: int = CARLING_N,
    k: float = TUKEY_K,
) -> DataFrame:
    """Every totals row with the band of its area and week of year over all years.

    One aggregation per (area, week) gathers that week's rows (one per
    year), computes the band once and explodes the rows back, so the band
    is never joined or windowed separately.  ``year`` restricts the output
    only after the statistics.
    """
    keys = list(keys)
    grouped = totals.groupBy(*keys, "week").agg(
        F.collect_list(F.struct(F.col(YEAR_WEEK), F.col("year"), F.col("cases").cast("long").alias("cases"))).alias("rows")
    )
    xs = F.array_sort(F.transform(F.col("rows"), lambda r: r["cases"]))
    grouped = grouped.select(*keys, "week", "rows", xs.alias("xs"))
    q1, q2, q3 = hinges(F.col("xs"))
    grouped = grouped.select("*", q1.alias("q1"), q2.alias("q2"), q3.alias("q3"))
    lo, hi = fences(F.col("q1"), F.col("q2"), F.col("q3"), method, n=n, k=k)
    grouped = grouped.select("*", lo.alias("fence_lo"), hi.alias("fence_hi"))
    w_lo, w_hi = whiskers(F.col("xs"), F.col("fence_lo"), F.col("fence_hi"))
    exploded = grouped.select(
        *keys, "week", "q1", "q3", "fence_lo", "fence_hi", w_lo.alias("whisker_lo"), w_hi.alias("whisker_hi"),
        F.explode("rows").alias("r"),
    )
    out = exploded.select(
        *keys,
        F.col("r.year_week").alias(YEAR_WEEK),
        F.col("r.year").alias("year"),
        F.col("week").cast("int").alias("week"),
        F.col("r.cases").alias("cases"),
        *CHANNEL_STATS,
    )
    if year is not None:
        out = out.where(F.col("year") == year)
    return out


def attach_envelope(totals: DataFrame, method: str = "carling", n: int = CARLING_N, k: float = TUKEY_K) -> DataFrame:
    """Band statistics of its week of year on every totals row, own and later years included."""
    return endemic_channel(totals, method=method, n=n, k=k)


def label_anomalies(channel: DataFrame) -> DataFrame:
    """Rows strictly outside their fences, labeled 'high' or 'low'; a total on a fence is normal."""
    label = F.when(F.col("cases") > F.col("fence_hi"), F.lit("high")).when(F.col("cases") < F.col("fence_lo"), F.lit("low"))
    keys = [c for c in channel.columns if c not in (YEAR_WEEK, "year", "week", "cases", *CHANNEL_STATS)]
    return channel.select(*keys, YEAR_WEEK, "year", "week", "cases", "fence_lo", "fence_hi", label.alias("label")).where(
        F.col("label").isNotNull()
    )


def anomaly_runs(channel: DataFrame, keys: Sequence[str] = (MUNICIPALITY,)) -> DataFrame:
    """Maximal runs of consecutive high rows per area, in year-week order.

    Gaps and islands: a row's position among all rows minus its position
    among high rows is constant within a run.  Each window is one area's
    weekly history, a few hundred rows.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(YEAR_WEEK)
    ranked = channel.select(*keys, YEAR_WEEK, "cases", "fence_hi").withColumn("pos", F.row_number().over(order))
    high = ranked.where(F.col("cases") > F.col("fence_hi"))
    high = high.withColumn("run", F.col("pos") - F.row_number().over(order))
    return high.groupBy(*keys, "run").agg(
        F.min(YEAR_WEEK).alias("start_year_week"),
        F.max(YEAR_WEEK).alias("end_year_week"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
        F.sum("cases").cast("long").alias("total_cases"),
        F.max("cases").cast("long").alias("peak_cases"),
    ).drop("run")


def scale_limit(totals: DataFrame) -> DataFrame:
    """Chart scale limit per municipality: s3 + 1.5 * (s3 + s1), quartiles added.

    s1 and s3 are interpolated percentiles of each totals row's seasonal
    median; weighting each week's median by its number of years gives the
    same values without joining the medians back to the rows.
    """
    v = _values_by_week(totals, [MUNICIPALITY])
    med = v.select(MUNICIPALITY, median_sorted(F.col("xs")).alias("q2"), F.size("xs").alias("n"))
    p = med.groupBy(MUNICIPALITY).agg(F.percentile(F.col("q2"), [0.25, 0.75], F.col("n")).alias("p"))
    s1, s3 = F.col("p")[0], F.col("p")[1]
    return p.select(MUNICIPALITY, s1.alias("s1"), s3.alias("s3"), (s3 + F.lit(1.5) * (s3 + s1)).alias("upper_limit"))


def seasonal_mean(panel: DataFrame) -> DataFrame:
    """Mean cell count per municipality and week of year over all units and years."""
    return panel.groupBy(MUNICIPALITY, "week").agg(F.avg(F.col("cases").cast("double")).alias("seasonal_mean"))


def seasonal_mean_from_counts(
    valid: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, weeks: int = WEEKS_PER_YEAR
) -> DataFrame:
    """The panel's seasonal mean computed from the sparse counts alone.

    Every unit of a municipality has a panel row for every week of that
    municipality, so the mean over the panel's cells of a week of year is
    the week's case sum over (units x weeks of that week of year).  Only
    the small counts are read; the panel is never built for it.
    """
    totals = weekly_totals_from_counts(valid, years, weeks)
    per_week = totals.groupBy(MUNICIPALITY, "week").agg(
        F.sum("cases").alias("_sum"), F.count(F.lit(1)).alias("_weeks")
    )
    units = valid.groupBy(MUNICIPALITY).agg(F.count_distinct("unit_id").alias("_units"))
    return per_week.join(units, MUNICIPALITY).select(
        MUNICIPALITY, "week", (F.col("_sum") / (F.col("_units") * F.col("_weeks"))).alias("seasonal_mean")
    )


def attach_seasonal_mean(panel: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Every panel row with the seasonal mean of its municipality and week.

    ``means`` (one row per municipality and week, as from
    ``seasonal_mean_from_counts``) avoids reading the panel twice; without
    it the mean is a partial aggregation of ``panel``.  Either way it has at
    most 53-odd rows per municipality and is joined back, never computed
    with a window over a large municipality-week partition.
    """
    means = seasonal_mean(panel) if means is None else means
    return panel.join(means.select(MUNICIPALITY, "week", "seasonal_mean"), [MUNICIPALITY, "week"], "left")
