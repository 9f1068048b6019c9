"""Nowcast: what recent weeks will have reported once all their notifications are in.

Notifications are counted by week and arrival delay as they were known on a given day.
Weeks over a year old show which share arrives within how many weeks; recent weeks
are scaled up by the share that can have arrived by now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.weeks import midnight_utc, utc_date, week_start
from sentinela.operators.clean import distinct_notifications
from sentinela.schema import MUNICIPALITY
from sentinela.session import checkpoint_root

#: Weeks younger than this are corrected; older ones tell how notifications arrive.
RECENT_WEEKS = 52


def arrivals_by_delay(accepted: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct notifications known on ``as_of``, per municipality, week and delay in whole weeks from its start."""
    known = accepted.where(F.col("RECEIVED_AT") < midnight_utc(as_of))
    first = distinct_notifications(known, "ID_MUNICIP", "DT_NOTIFIC").withColumn("week_start", week_start(F.col("DT_NOTIFIC")))
    delay = F.greatest(F.lit(0), F.floor(F.datediff(utc_date(F.col("RECEIVED_AT")), "week_start") / 7)).cast("int")
    return first.groupBy(F.col("ID_MUNICIP").alias(MUNICIPALITY), "week_start", delay.alias("delay")).agg(F.count("*").alias("n"))


def nowcast(accepted: DataFrame, as_of: dt.date) -> DataFrame:
    """Reported and expected notifications of each municipality and week of the year before ``as_of``, a Sunday.

    ``accepted`` holds the notifications that count.  ``completeness`` is the share of older
    weeks' notifications, all municipalities together, that had arrived at the week's age, and
    ``estimated`` is ``reported`` over it; both are null where older weeks tell nothing.
    What arrives later changes nothing, so past nowcasts can be repeated.
    """
    if as_of.isoweekday() != 7:
        raise ValueError(f"as_of must be a Sunday, not {as_of:%A}, {as_of}")
    checkpoint_root(accepted.sparkSession)
    age = F.floor(F.datediff(F.lit(as_of), "week_start") / 7 - 1).cast("int")
    arrivals = arrivals_by_delay(accepted, as_of).withColumn("age", age).checkpoint()
    within = [F.sum(F.when(F.col("delay") <= a, F.col("n")).otherwise(0)) / F.sum("n") for a in range(RECENT_WEEKS)]
    shares = arrivals.where((F.col("age") >= RECENT_WEEKS) & (F.col("delay") <= RECENT_WEEKS)).agg(F.array(*within).alias("shares"))
    recent = arrivals.where(F.col("age").between(0, RECENT_WEEKS - 1)).groupBy(MUNICIPALITY, "week_start", "age").agg(F.sum("n").alias("reported"))
    return recent.crossJoin(F.broadcast(shares)).select(
        MUNICIPALITY, "week_start", "reported", F.get("shares", F.col("age")).alias("completeness")
    ).withColumn("estimated", F.try_divide("reported", "completeness"))
