"""Code columns of the export: disease, classification, unit and municipality ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Disease codes (ICD-10) recoded to the short labels the dashboard uses.
DISEASE_CODES = {"A90": "1", "A92": "2"}
# Final classifications recoded to short labels.
CLASSIFICATION_CODES = {"Dengue": "1", "Chikungunya": "2", "Discarded/Inconclusive": "3"}


def _recode(col: Column, mapping: dict[str, str]) -> Column:
    """Whole-value recode; anything not in ``mapping`` (null included) passes through."""
    expr = None
    for raw, code in mapping.items():
        expr = F.when(col == raw, F.lit(code)) if expr is None else expr.when(col == raw, F.lit(code))
    return expr.otherwise(col)


def recode_disease(col: Column) -> Column:
    """'A90' -> '1', 'A92' -> '2'; 'a90', ' A90', 'A920' and null stay as they are."""
    return _recode(col, DISEASE_CODES)


def recode_classification(col: Column) -> Column:
    """'Dengue' -> '1', 'Chikungunya' -> '2', 'Discarded/Inconclusive' -> '3'; others stay."""
    return _recode(col, CLASSIFICATION_CODES)


def cast_unit_id(col: Column) -> Column:
    """Unit id stored as a fractional number or as text, truncated toward zero.

    Text that is not a number gives null instead of an error, even with ANSI
    mode on, because both steps use ``try_cast``.
    """
    return col.try_cast("double").try_cast("long")


def normalize_municipality_id(col: Column) -> Column:
    """Drop the check digit of a seven-digit municipality code (5218805 -> 521880)."""
    return F.when(col > 999999, F.floor(col / 10)).otherwise(col).cast("long")


def normalize_municipality_ids(ids: Iterable[int | str]) -> list[int]:
    """The same normalization for a caller's list of six- or seven-digit codes."""
    out = []
    for raw in ids:
        value = int(str(raw).strip())
        out.append(value // 10 if value > 999999 else value)
    return sorted(set(out))
