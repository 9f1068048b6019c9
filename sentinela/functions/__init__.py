"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from sentinela.functions.codes import (
    cast_unit_id,
    normalize_municipality_id,
    normalize_municipality_ids,
    recode_classification,
    recode_disease,
)
from sentinela.functions.markers import classify_vs_mean, floor_cases, size_bucket
from sentinela.functions.text import city_key, match_key
from sentinela.functions.weeks import make_year_week, year_week_label, split_year, split_week

__all__ = [
    "cast_unit_id",
    "city_key",
    "classify_vs_mean",
    "floor_cases",
    "make_year_week",
    "match_key",
    "normalize_municipality_id",
    "normalize_municipality_ids",
    "recode_classification",
    "recode_disease",
    "size_bucket",
    "split_week",
    "split_year",
    "year_week_label",
]
