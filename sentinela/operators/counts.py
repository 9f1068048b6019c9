"""Unit-week case counts: the one aggregation over the full notification volume.

Counting is a partial-then-final hash aggregation, so a municipality or unit
holding a large share of all rows is combined map-side before the shuffle;
the shuffled data is bounded by units times weeks, not by notifications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.schema import MIN_UNIT_ID, MUNICIPALITY, UNIT, YEAR_WEEK


def unit_week_counts(clean: DataFrame) -> DataFrame:
    """Clean rows per (municipality, unit, notification week); null weeks left out.

    Every disease and classification counts; no unit-id threshold applies here.
    """
    return (
        clean.where(F.col("SEM_NOT").isNotNull() & F.col("ID_UNIDADE").isNotNull())
        .groupBy(
            F.col("ID_MUNICIP").alias(MUNICIPALITY),
            F.col("ID_UNIDADE").cast("long").alias(UNIT),
            F.col("SEM_NOT").cast("int").alias(YEAR_WEEK),
        )
        .agg(F.count(F.lit(1)).alias("cases"))
    )


def daily_unit_cases(accepted: DataFrame) -> DataFrame:
    """Accepted notifications per municipality, unit and notification day; repeated rows each count."""
    return accepted.groupBy(
        F.col("ID_MUNICIP").alias(MUNICIPALITY), F.floor("ID_UNIDADE").alias(UNIT), F.col("DT_NOTIFIC").alias("day")
    ).agg(F.count("*").alias("cases"))


def filter_valid_units(counts: DataFrame, min_id: int = MIN_UNIT_ID) -> DataFrame:
    """Counts of valid units (id >= ``min_id``); the others leave every total downstream."""
    return counts.where(F.col(UNIT) >= min_id)


def observed_keys(valid: DataFrame, kind: str | None = None) -> DataFrame:
    """Distinct units ('unit') or observed weeks ('week') per municipality.

    With ``kind=None`` both axes are returned, told apart by ``kind``.
    """
    kinds = ["unit", "week"] if kind is None else [kind]
    parts = []
    for k in kinds:
        if k not in ("unit", "week"):
            raise ValueError(f"kind must be 'unit' or 'week', not {k!r}")
        source = UNIT if k == "unit" else YEAR_WEEK
        parts.append(
            valid.select(
                MUNICIPALITY, F.lit(k).alias("kind"), F.col(source).cast("long").alias("value")
            ).distinct()
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
