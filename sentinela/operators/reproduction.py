"""The reproduction number: how many new cases each case leads to, week by week.

Every case is expected to cause others over the forty days after its onset, most of them
about two weeks later.  A week's cases over those that earlier onsets lead to expect,
at one new case each, tell whether the epidemic grows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.gamma import gamma_quantiles
from sentinela.functions.weeks import week_start
from sentinela.operators.clean import distinct_notifications
from sentinela.schema import MUNICIPALITY

LONGEST_DAYS = 40
#: Prior of the reproduction number: a gamma distribution of this shape and rate, mean 5.
PRIOR_SHAPE, PRIOR_RATE = 1, 0.2


def serial_interval(days: int = LONGEST_DAYS) -> list[float]:
    """The chance that a new case begins 1, 2, ... ``days`` after the one that caused it (15 on average)."""
    weights = [s ** 4 * math.exp(-s / 3) for s in range(1, days + 1)]
    return [w / sum(weights) for w in weights]


def reproduction_number(accepted: DataFrame) -> DataFrame:
    """Cases, expected cases and reproduction number with its 95% interval, per municipality and week of onset.

    ``accepted`` holds the notifications that count; copies sent again count once and rows
    without an onset day not at all.  Rows end with the week of the latest onset anywhere,
    weeks without cases included, and begin where earlier onsets let cases be expected.
    Later onsets change no earlier row.
    """
    onsets = distinct_notifications(accepted.where("DT_SIN_PRI is not null"), "ID_MUNICIP", "DT_SIN_PRI").groupBy(
        F.col("ID_MUNICIP").alias(MUNICIPALITY), F.col("DT_SIN_PRI").alias("day")).agg(F.count("*").alias("n"))
    share = lambda after, cases, expected: F.struct(F.lit(after).alias("after"), F.lit(cases).alias("cases"), F.lit(expected).alias("expected"))
    caused = [share(s, 0.0, w) for s, w in enumerate(serial_interval(), 1)]
    spread = onsets.select("*", F.explode(F.array(share(0, 1.0, 0.0), *caused)).alias("x"))
    start = week_start(F.date_add("day", F.col("x.after")))
    weeks = spread.groupBy(MUNICIPALITY, start.alias("week_start")).agg(
        F.sum(F.col("n") * F.col("x.cases")).cast("long").alias("cases"), F.sum(F.col("n") * F.col("x.expected")).alias("expected"),
        F.max(F.when(F.col("x.cases") == 1, F.col("day"))).alias("latest"))
    last = weeks.agg(week_start(F.max("latest")).alias("last"))
    shape, rate = F.col("cases") + PRIOR_SHAPE, F.col("expected") + PRIOR_RATE
    return (
        weeks.crossJoin(F.broadcast(last)).where("expected > 0 and week_start <= last")
        .withColumn("q", gamma_quantiles(shape.cast("double"), [0.025, 0.975]))
        .select(MUNICIPALITY, "week_start", "cases", "expected", (shape / rate).alias("r_mean"), (F.col("q")[0] / rate).alias("r_lo"), (F.col("q")[1] / rate).alias("r_hi")))
