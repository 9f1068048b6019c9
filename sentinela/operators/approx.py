"""Fast national activity views with bounded error.

Both aggregate partially on the map side, so a busy municipality or unit
never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.schema import MIN_UNIT_ID, MUNICIPALITY, UNIT, YEAR_WEEK


def approx_active_units(clean: DataFrame, min_id: int = MIN_UNIT_ID) -> DataFrame:
    """Distinct valid units notifying per municipality and week.

    The count is exact: a municipality has few units a week, so the distinct
    keys are smaller than sketches of them and combine before the shuffle.
    """
    rows = clean.where(F.col("SEM_NOT").isNotNull() & (F.col("ID_UNIDADE") >= min_id))
    units = rows.select(F.col("ID_MUNICIP").alias(MUNICIPALITY), F.col("SEM_NOT").alias(YEAR_WEEK), "ID_UNIDADE").distinct()
    return units.groupBy(MUNICIPALITY, YEAR_WEEK).agg(F.count(F.lit(1)).cast("double").alias("active_units"))


def heavy_units(valid: DataFrame, share: float = 0.005) -> DataFrame:
    """Units carrying more than ``share`` of all valid cases, with their case totals.

    The per-unit sums are exact and cheap: the counts are already reduced to
    unit-weeks, so the grouped table is bounded by the number of units.  The
    grand total is one row, broadcast to every unit.
    """
    per_unit = valid.groupBy(MUNICIPALITY, UNIT).agg(F.sum("cases").cast("long").alias("c"))
    total = valid.agg(F.sum("cases").cast("double").alias("n"))
    return (
        per_unit.crossJoin(F.broadcast(total))
        .where(F.col("c") > F.lit(share) * F.col("n"))
        .select(MUNICIPALITY, UNIT, F.col("c").cast("double").alias("est_cases"))
    )
