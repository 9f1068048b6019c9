"""Cleaning of raw notifications into the 51-column clean stage.

All steps are narrow (filters and one projection), except the semi join to
the municipality list, which Spark plans as a broadcast when that list is
small and as a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions.codes import (
    cast_unit_id,
    normalize_municipality_ids,
    recode_classification,
    recode_disease,
)
from sentinela.operators.sieve import repeated, sieve, sift
from sentinela.schema import (
    CLEAN_COLUMNS,
    DENIED_UNITS,
    EXPORT_COLUMNS,
    MIN_UNIT_ID,
    MUNICIPALITY,
    NOTIFICATION_COLUMNS,
)


def filter_municipality(raw: DataFrame, ids: Iterable[int | str]) -> DataFrame:
    """Rows notified by one of ``ids`` (by ``ID_MUNICIP``, never by residence).

    A seven-digit id loses its check digit first; data codes are not
    normalized, so a seven-digit ``ID_MUNICIP`` matches no id.
    """
    wanted = normalize_municipality_ids(ids)
    return raw.where(F.col("ID_MUNICIP").isin(wanted))


def keep_known_municipalities(raw: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Rows whose ``ID_MUNICIP`` is a municipality of the list (a semi join)."""
    known = municipalities.select(F.col(MUNICIPALITY).alias("ID_MUNICIP"))
    return raw.join(known, "ID_MUNICIP", "left_semi").select(*raw.columns)


def drop_denied_units(raw: DataFrame, denied: Iterable[int] = DENIED_UNITS) -> DataFrame:
    """Drop rows carrying a known bad unit id; a missing unit id passes."""
    unit = F.col("ID_UNIDADE")
    return raw.where(unit.isNull() | ~unit.isin([float(d) for d in denied]))


def project_notifications(raw: DataFrame) -> DataFrame:
    """The clean layout without recoding: dates and landing columns dropped,
    ``ID_AGRAVO`` then ``CLASSI_FIN`` moved to the end."""
    return raw.select(*CLEAN_COLUMNS)


def clean_columns(rows: DataFrame, keep: Iterable[str | Column] = ()) -> DataFrame:
    """Project to the clean layout with unit id cast and codes recoded; ``keep`` columns follow unchanged."""
    exprs = []
    for c in CLEAN_COLUMNS:
        if c == "ID_UNIDADE":
            exprs.append(cast_unit_id(F.col(c)).alias(c))
        elif c == "ID_AGRAVO":
            exprs.append(recode_disease(F.col(c)).alias(c))
        elif c == "CLASSI_FIN":
            exprs.append(recode_classification(F.col(c)).alias(c))
        else:
            exprs.append(F.col(c))
    return rows.select(*exprs, *keep)


def clean_notifications(
    raw: DataFrame,
    municipalities: DataFrame | None = None,
    ids: Iterable[int | str] | None = None,
    denied: Iterable[int] = DENIED_UNITS,
    keep: Iterable[str | Column] = (),
) -> DataFrame:
    """The clean stage: chosen municipalities, usable unit ids, recoded codes.

    ``ids`` picks municipalities explicitly; otherwise every municipality of
    ``municipalities`` is kept.  Rows with a missing or denied unit id are
    dropped; repeated rows all stay.  ``keep`` names further columns to pass on.
    """
    if ids is not None:
        rows = filter_municipality(raw, ids)
    elif municipalities is not None:
        rows = keep_known_municipalities(raw, municipalities)
    else:
        rows = raw
    rows = drop_denied_units(rows, denied).where(F.col("ID_UNIDADE").isNotNull())
    return clean_columns(rows, keep)


def notification_count(clean: DataFrame) -> DataFrame:
    """Clean rows per municipality (the cleaning step's progress figure)."""
    return clean.groupBy(F.col("ID_MUNICIP").alias(MUNICIPALITY)).agg(
        F.count(F.lit(1)).alias("notifications")
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate extracts by column name, keeping every duplicate."""
    return reduce(lambda a, b: a.unionByName(b), batches)


def dedupe_resent_notifications(raw: DataFrame) -> DataFrame:
    """One row per distinct export record, with the landing columns of its first arrival.

    Rows equal in all 56 export columns (nulls equal) are one notification;
    the copy kept has the smallest ``RECEIVED_AT``, then ``EXTRACT_ID``.  Most
    notifications are sent once: they stay where they are, and only rows whose hash
    comes again are shuffled whole and compared.  For this ``raw`` is read three times.
    """
    # Both landing columns in one number, arrival time first: its minimum can be
    # kept in a hash aggregation, where a struct would need the rows sorted.
    wide, room = T.DecimalType(38, 0), F.lit(10 ** 18).cast(T.DecimalType(19, 0))
    landed = (F.unix_micros("RECEIVED_AT").cast(T.DecimalType(18, 0)) * room).cast(wide) + F.col("EXTRACT_ID")
    digest = F.xxhash64(F.struct(*EXPORT_COLUMNS))
    resent = sieve(repeated(raw.select(digest.alias("digest"))))
    once = sift(raw, digest, resent, passing=False).select(*EXPORT_COLUMNS, landed.cast(wide).alias("_first"))
    again = sift(raw, digest, resent).groupBy(*EXPORT_COLUMNS).agg(F.min(landed.cast(wide)).alias("_first"))
    return once.unionByName(again).select(
        *EXPORT_COLUMNS,
        (F.col("_first") % room).cast("long").alias("EXTRACT_ID"),
        F.timestamp_micros(F.expr("_first div 1000000000000000000BD")).alias("RECEIVED_AT"),
    )


def distinct_notifications(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every distinct export record of ``rows``, with RECEIVED_AT of its first arrival.

    The same records as ``dedupe_resent_notifications`` keeps, for jobs that need few
    of their columns: two 64-bit hashes stand for the whole record, so the shuffle
    doesn't carry it.  Hashing passes over nulls, hence the list of which are null.
    """
    nulls = F.array(*map(F.isnull, EXPORT_COLUMNS))
    digest = [F.xxhash64(F.lit(i), nulls, F.struct(*EXPORT_COLUMNS)).alias(f"_digest{i}") for i in range(2)]
    return rows.groupBy(*columns, *digest).agg(F.min("RECEIVED_AT").alias("RECEIVED_AT")).select(*columns, "RECEIVED_AT")


# Rejection reasons, in the order they are tested.
QUARANTINE_REASONS = ("unknown_municipality", "missing_unit", "denied_unit", "missing_week", "short_unit")


def with_rejection_reason(
    raw: DataFrame,
    municipalities: DataFrame,
    denied: Iterable[int] = DENIED_UNITS,
    min_id: int = MIN_UNIT_ID,
) -> DataFrame:
    """Every notification with ``reason``: the first rule that keeps it from the
    valid weekly counts, or null when the row is counted."""
    known = municipalities.select(
        F.col(MUNICIPALITY).alias("ID_MUNICIP"), F.lit(True).alias("_known")
    ).dropDuplicates(["ID_MUNICIP"])
    unit = F.col("ID_UNIDADE")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_municipality"))
        .when(unit.isNull(), F.lit("missing_unit"))
        .when(unit.isin([float(d) for d in denied]), F.lit("denied_unit"))
        .when(F.col("SEM_NOT").isNull(), F.lit("missing_week"))
        .when(cast_unit_id(unit) < min_id, F.lit("short_unit"))
    )
    return raw.join(known, "ID_MUNICIP", "left").select(
        *NOTIFICATION_COLUMNS, reason.alias("reason")
    )


def quarantine_notifications(raw: DataFrame, municipalities: DataFrame, **kwargs) -> DataFrame:
    """Rows that cannot reach the valid counts, each with its first reason."""
    return with_rejection_reason(raw, municipalities, **kwargs).where(F.col("reason").isNotNull())


def accepted_notifications(raw: DataFrame, municipalities: DataFrame, **kwargs) -> DataFrame:
    """The rows that reach the valid counts: all that ``quarantine_notifications`` doesn't set apart."""
    return with_rejection_reason(raw, municipalities, **kwargs).where(F.col("reason").isNull()).drop("reason")


def case_mix(clean: DataFrame) -> DataFrame:
    """Clean rows per municipality, epidemiological year, disease and classification."""
    return (
        clean.where(F.col("SEM_NOT").isNotNull())
        .groupBy(
            F.col("ID_MUNICIP").alias(MUNICIPALITY),
            F.floor(F.col("SEM_NOT") / 100).cast("int").alias("year"),
            F.col("ID_AGRAVO").alias("disease"),
            F.col("CLASSI_FIN").alias("classification"),
        )
        .agg(F.count(F.lit(1)).alias("notifications"))
    )
