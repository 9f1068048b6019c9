"""Endemic channel queries: is this week unusual for its place and season?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.weeks import split_week, split_year
from sentinela.operators.clean import clean_notifications
from sentinela.operators.counts import filter_valid_units, unit_week_counts
from sentinela.operators.panel import DEFAULT_YEARS
from sentinela.operators.seasonal import (
    CHANNEL_STATS,
    anomaly_runs,
    endemic_channel,
    label_anomalies,
    weekly_totals_from_counts,
)
from sentinela.schema import MIN_UNIT_ID, MUNICIPALITY, YEAR_WEEK

DISEASES = ("1", "2")


def valid_counts(raw: DataFrame, municipalities: DataFrame, ids=None) -> DataFrame:
    """Valid unit-week counts straight from raw notifications."""
    return filter_valid_units(unit_week_counts(clean_notifications(raw, municipalities, ids)))


def city_channel(raw: DataFrame, municipalities: DataFrame, year: int | None = None, method: str = "carling",
                 years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """The endemic channel of every municipality from raw notifications.

    The channel needs no unit panel: valid counts are summed per
    municipality-week and gap-filled at that grain.
    """
    totals = weekly_totals_from_counts(valid_counts(raw, municipalities), years)
    return endemic_channel(totals, year=year, method=method)


def residence_channel(raw: DataFrame, municipalities: DataFrame, year: int | None = None, method: str = "carling",
                      years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """The endemic channel by municipality of residence, wherever a case was notified.

    Rows count that carry a week, a valid unit and a listed municipality of residence; the
    notifying municipality plays no part.
    """
    home = F.col("ID_MN_RESI").alias(MUNICIPALITY)
    rows = raw.where(F.col("SEM_NOT").isNotNull() & (F.floor("ID_UNIDADE") >= MIN_UNIT_ID)).select(home, F.col("SEM_NOT").alias(YEAR_WEEK))
    counts = rows.groupBy(MUNICIPALITY, YEAR_WEEK).agg(F.count("*").alias("cases")).join(municipalities.select(MUNICIPALITY), MUNICIPALITY, "left_semi")
    return endemic_channel(weekly_totals_from_counts(counts, years), year=year, method=method)


def incidence_channel(channel: DataFrame, municipalities: DataFrame, per: int = 100_000) -> DataFrame:
    """``channel`` with cases, band and whiskers as rates per ``per`` inhabitants.

    Rates are null where the population is unknown or not positive.
    """
    scale = F.when(F.col("population") > 0, F.col("population"))
    rate = lambda c: (F.col(c) * per / scale).alias("rate" if c == "cases" else c)
    return channel.join(municipalities.select(MUNICIPALITY, "population"), MUNICIPALITY, "left").select(
        MUNICIPALITY, YEAR_WEEK, "year", "week", "cases", "population", rate("cases"), *map(rate, CHANNEL_STATS))


def anomalous_weeks(channel: DataFrame) -> DataFrame:
    """Municipality-weeks strictly outside their fences, labeled high or low.

    Hinges split by value: when over half the years of a week are zero both
    fences are 0, so any case that week is high.
    """
    return label_anomalies(channel)


def epidemic_runs(channel: DataFrame) -> DataFrame:
    """Maximal runs of consecutive high weeks per municipality."""
    return anomaly_runs(channel)


def state_totals(totals: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Weekly totals per state: the sum over its municipalities having that year-week."""
    states = municipalities.select(MUNICIPALITY, "state_code")
    return (
        totals.join(states, MUNICIPALITY)
        .groupBy("state_code", YEAR_WEEK)
        .agg(F.sum("cases").cast("long").alias("cases"))
        .select("state_code", YEAR_WEEK, split_year(F.col(YEAR_WEEK)).alias("year"),
                split_week(F.col(YEAR_WEEK)).alias("week"), "cases")
    )


def state_endemic_channel(totals: DataFrame, municipalities: DataFrame, method: str = "carling") -> DataFrame:
    """The channel at state level, the band built per state and week of year."""
    return endemic_channel(state_totals(totals, municipalities), keys=["state_code"], method=method)


def disease_totals(clean: DataFrame, valid: DataFrame, years: tuple[int, int] = DEFAULT_YEARS,
                   min_id: int = MIN_UNIT_ID) -> DataFrame:
    """Weekly totals per municipality and recoded disease ('1' dengue, '2' chikungunya).

    Every week of a municipality's panel appears for both diseases, zero
    when the disease had no valid case that week.
    """
    weeks = weekly_totals_from_counts(valid, years).select(MUNICIPALITY, YEAR_WEEK)
    diseases = valid.sparkSession.createDataFrame([(d,) for d in DISEASES], "disease string")
    zeros = weeks.crossJoin(F.broadcast(diseases)).select(
        MUNICIPALITY, "disease", YEAR_WEEK, F.lit(0).cast("long").alias("cases")
    )
    rows = clean.where(
        F.col("SEM_NOT").isNotNull() & (F.col("ID_UNIDADE") >= min_id) & F.col("ID_AGRAVO").isin(list(DISEASES))
    ).select(F.col("ID_MUNICIP").alias(MUNICIPALITY), F.col("ID_AGRAVO").alias("disease"),
             F.col("SEM_NOT").alias(YEAR_WEEK), F.lit(1).cast("long").alias("cases"))
    return (
        zeros.unionByName(rows)
        .groupBy(MUNICIPALITY, "disease", YEAR_WEEK)
        .agg(F.sum("cases").cast("long").alias("cases"))
        .select(MUNICIPALITY, "disease", YEAR_WEEK, split_year(F.col(YEAR_WEEK)).alias("year"),
                split_week(F.col(YEAR_WEEK)).alias("week"), "cases")
    )


def disease_endemic_channel(clean: DataFrame, valid: DataFrame, method: str = "carling",
                            years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """The channel computed separately for dengue and chikungunya."""
    return endemic_channel(disease_totals(clean, valid, years), keys=[MUNICIPALITY, "disease"], method=method)


def weekly_totals_rollup(totals: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Weekly totals at municipality, state and country level in one aggregation.

    Grouping sets expand each totals row three ways before the partial
    aggregation, so the three levels cost one shuffle.
    """
    t = totals.join(municipalities.select(MUNICIPALITY, "state_code"), MUNICIPALITY, "left")
    g = t.groupingSets(
        [[MUNICIPALITY, "state_code", YEAR_WEEK], ["state_code", YEAR_WEEK], [YEAR_WEEK]],
        MUNICIPALITY, "state_code", YEAR_WEEK,
    ).agg(F.sum("cases").cast("long").alias("cases"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "municipality").when(F.col("gid") == 4, "state").otherwise("country")
    area = (
        F.when(F.col("gid") == 0, F.col(MUNICIPALITY))
        .when(F.col("gid") == 4, F.col("state_code").cast("long"))
        .otherwise(F.lit(0).cast("long"))
    )
    return g.select(level.alias("level"), area.alias("area_id"), YEAR_WEEK, "cases")
