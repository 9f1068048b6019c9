"""Reporting delay: how long notifications take to land after they are notified.

Recent weeks always look low because part of their cases has not landed
yet.  The delay profile says, per municipality and notification week, how
many distinct notifications had landed within each horizon, which is what a
nowcast needs to scale recent weeks up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.operators.clean import distinct_notifications, drop_denied_units, keep_known_municipalities
from sentinela.schema import MUNICIPALITY, YEAR_WEEK

# Landing horizons, in days after the notification date.
DELAY_HORIZONS = (7, 14, 28, 56)


def reporting_delay_profile(
    raw: DataFrame, municipalities: DataFrame, horizons: Sequence[int] = DELAY_HORIZONS
) -> DataFrame:
    """Distinct notifications per municipality and week, and how many landed within each horizon.

    Re-sent copies are removed first (a notification's delay is that of its
    first arrival); rows are those that reach the clean stage and carry a
    week.  The delay is whole days from the notification date to the UTC arrival
    date.  A horizon that had not passed for the whole week when the latest row of
    ``raw`` landed is null: its count would still grow.  Only the columns counted
    and a hash of each record are shuffled.
    """
    arrived = F.to_date(F.to_utc_timestamp("RECEIVED_AT", F.current_timezone()))
    latest = raw.agg(F.max(arrived).alias("latest"))
    known = drop_denied_units(keep_known_municipalities(raw, municipalities)).where(
        F.col("ID_UNIDADE").isNotNull() & F.col("SEM_NOT").isNotNull()
    )
    landed = F.when(F.col("EXTRACT_ID").isNotNull(), F.col("RECEIVED_AT"))
    rows = distinct_notifications(known.withColumn("RECEIVED_AT", landed), "ID_MUNICIP", "SEM_NOT", "DT_NOTIFIC")
    saturday = F.next_day(F.date_sub("DT_NOTIFIC", 1), "SAT")
    rows = rows.select(
        F.col("ID_MUNICIP").alias(MUNICIPALITY), F.col("SEM_NOT").alias(YEAR_WEEK),
        F.datediff(arrived, "DT_NOTIFIC").alias("d"), saturday.alias("week_end"),
    )
    landed = [F.count(F.when(F.col("d") <= h, 1)).alias(f"landed_{h}d") for h in horizons]
    weeks = rows.groupBy(MUNICIPALITY, YEAR_WEEK).agg(
        F.count(F.lit(1)).alias("notifications"), *landed,
        F.max("d").cast("int").alias("max_delay_days"), F.max("week_end").alias("week_end"),
    )
    passed = {f"landed_{h}d": F.when(F.date_add("week_end", h) <= F.col("latest"), F.col(f"landed_{h}d")) for h in horizons}
    return weeks.crossJoin(F.broadcast(latest)).withColumns(passed).drop("week_end", "latest")
