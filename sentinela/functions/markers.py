"""Map marker sizing and the above/below-mean class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def size_bucket(cases: Column) -> Column:
    """5 when cases <= 5 (zero included), 10 when <= 10, otherwise 15."""
    return F.when(cases <= 5, 5).when(cases <= 10, 10).otherwise(15).cast("int")


def floor_cases(cases: Column, floor: int = 1) -> Column:
    """Case count raised to at least ``floor`` (the marker radius never vanishes)."""
    return F.greatest(cases, F.lit(floor).cast("long")).cast("long")


def classify_vs_mean(cases: Column, mean: Column, factor: float = 1.0) -> Column:
    """'below' when cases <= mean * factor (a tie is below), otherwise 'above'."""
    threshold = mean if factor == 1 else mean * F.lit(float(factor))
    return F.when(cases <= threshold, F.lit("below")).otherwise(F.lit("above"))
