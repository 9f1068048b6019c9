"""The staged build: raw notifications to clean, counts and panel stages.

Each stage is read back from storage before the next one is computed, so a
lost executor recomputes from stored files, never from the raw scan, and
each stage is written only for municipalities that do not have it yet.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sentinela.operators.clean import clean_notifications, notification_count, with_rejection_reason
from sentinela.operators.counts import filter_valid_units, unit_week_counts
from sentinela.operators.geo import geocode_units, lookup_unit_address
from sentinela.operators.panel import DEFAULT_YEARS, panel_units, unit_week_panel
from sentinela.schema import COUNTS_SCHEMA, MUNICIPALITY, NOTIFICATION_COLUMNS, TABLE_SCHEMAS, UNIT, YEAR_WEEK
from sentinela.sources.stages import materialize_missing, read_stage, stage_path, write_stage
from sentinela.functions.codes import normalize_municipality_ids

STAGE_ORDER = ("clean", "counts", "panel")


def unit_points(valid: DataFrame, municipalities: DataFrame, registry: DataFrame, geocodes: DataFrame) -> DataFrame:
    """One point per valid unit: registry address plus city name, through the geocoder answers."""
    addresses = lookup_unit_address(panel_units(valid), registry)
    return geocode_units(addresses, municipalities, geocodes)


def _ids(ids):
    return None if ids is None else normalize_municipality_ids(ids)


def build_stages(
    raw: DataFrame, municipalities: DataFrame, registry: DataFrame, geocodes: DataFrame, root: str,
    ids=None, years: tuple[int, int] = DEFAULT_YEARS,
) -> DataFrame:
    """Build the missing stages for ``ids`` (default all).

    The writes happen here; the returned (municipality_id, stage) table of
    what was written is lazy and costs a stage listing only if it is used.
    """
    spark = raw.sparkSession
    ids = _ids(ids)
    written = []
    clean = clean_notifications(raw, municipalities, ids)
    written.append(materialize_missing(clean, root, "clean").withColumn("stage", F.lit("clean")))
    counts = unit_week_counts(read_stage(spark, root, "clean", ids))
    written.append(materialize_missing(counts, root, "counts").withColumn("stage", F.lit("counts")))
    valid = filter_valid_units(read_stage(spark, root, "counts", ids))
    panel = unit_week_panel(valid, unit_points(valid, municipalities, registry, geocodes), years)
    written.append(materialize_missing(panel, root, "panel").withColumn("stage", F.lit("panel")))
    return reduce(lambda a, b: a.unionByName(b), written)


CLEAN_REPORT = "clean_report"


def build_clean(raw: DataFrame, municipalities: DataFrame, root: str, ids=None) -> DataFrame:
    """Store the clean stage for ``ids`` (default all) and report its rows per municipality.

    The report is counted from the stored stage, of which it reads no column but the
    partition's, and added with its time to ``clean_report`` under ``root``.
    """
    spark = raw.sparkSession
    clean = clean_notifications(raw, municipalities, _ids(ids))
    write_stage(clean, root, "clean")
    report = notification_count(read_stage(spark, root, "clean", _ids(ids))).withColumn("built_at", F.current_timestamp())
    report.coalesce(1).write.mode("append").parquet(stage_path(root, CLEAN_REPORT))
    return spark.read.parquet(stage_path(root, CLEAN_REPORT))


def build_city_results(
    raw: DataFrame, municipalities: DataFrame, registry: DataFrame, geocodes: DataFrame, root: str,
    ids=None, years: tuple[int, int] = DEFAULT_YEARS,
) -> DataFrame:
    """Run the whole build in one job and return the stored panel of ``ids``.

    Stages already stored for a municipality are kept as they are.
    """
    build_stages(raw, municipalities, registry, geocodes, root, ids, years)
    return read_stage(raw.sparkSession, root, "panel", _ids(ids))


def resume_city_build(
    raw: DataFrame, municipalities: DataFrame, registry: DataFrame, geocodes: DataFrame, root: str,
    ids=None, years: tuple[int, int] = DEFAULT_YEARS,
) -> DataFrame:
    """Finish an interrupted build: write only missing municipality stages.

    Returns one row per (municipality_id, stage) this run wrote; a second
    run at once returns nothing and leaves every stored file as it was.
    """
    written = build_stages(raw, municipalities, registry, geocodes, root, ids, years)
    return written.checkpoint(eager=True).select(MUNICIPALITY, "stage")


def quarantine_and_clean(raw: DataFrame, municipalities: DataFrame, root: str) -> DataFrame:
    """Split raw notifications into quarantined rows (with reason) and the clean stage.

    Rejected rows go to a new folder under ``<root>/quarantine``, partitioned
    by reason; accepted rows are cleaned into the clean stage.  Returns the
    rows this run quarantined, none if all were accepted.
    """
    spark = raw.sparkSession
    tagged = with_rejection_reason(raw, municipalities)
    rejected = tagged.where(F.col("reason").isNotNull())
    path = f"{root.rstrip('/')}/quarantine/{uuid.uuid4().hex}"
    rejected.write.partitionBy("reason").parquet(path)
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    write_stage(clean_notifications(accepted), root, "clean")
    stored = spark.read.schema(T.StructType([*TABLE_SCHEMAS["notifications"], T.StructField("reason", T.StringType())])).parquet(path)
    return stored.select(*NOTIFICATION_COLUMNS, "reason")


# --- incremental merge of new extracts into the counts stage -----------------

MERGED = "merged_extracts"


def merged_after(fresh: DataFrame, known: DataFrame) -> DataFrame:
    """``merged_extracts`` of each municipality in ``fresh``: the known ones and those its rows came in.

    Extracts are made distinct before they meet the known ones, so no notification carries or sorts that list.
    """
    brought = fresh.select("ID_MUNICIP", "EXTRACT_ID").distinct().groupBy("ID_MUNICIP").agg(F.collect_set("EXTRACT_ID").alias("_brought"))
    before = F.coalesce(MERGED, F.array().cast("array<long>"))
    return brought.join(known, "ID_MUNICIP", "left").select(
        F.col("ID_MUNICIP").alias(MUNICIPALITY), F.array_sort(F.array_union(before, "_brought")).alias(MERGED))


def merge_extracts(
    spark: SparkSession, root: str, new_rows: DataFrame, municipalities: DataFrame, built_upto: int = 0
) -> DataFrame:
    """Add the counts of newly landed extracts to the counts stage under ``root``.

    The ids of merged extracts are stored with each municipality's counts (on
    its first row, as ``merged_extracts``), so both change in one commit.
    An extract a municipality already has is skipped; extracts may come in any
    order.  ``built_upto`` is the last extract in a stage that was built from
    raw notifications, for municipalities nothing was merged into yet.  Only
    municipalities with new rows are rewritten.  Returns the stored counts.
    """
    path = stage_path(root, "counts")
    key = [MUNICIPALITY, UNIT, YEAR_WEEK]
    try:
        stored = spark.read.schema(T.StructType([*COUNTS_SCHEMA, T.StructField(MERGED, T.ArrayType(T.LongType()))])).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], f"{MUNICIPALITY} long, {UNIT} long, {YEAR_WEEK} int, cases long, {MERGED} array<long>")
    known = stored.groupBy(F.col(MUNICIPALITY).cast("long").alias("ID_MUNICIP")).agg(
        F.coalesce(F.max(MERGED), F.sequence(F.lit(1), F.lit(built_upto)).cast("array<long>") if built_upto else F.array().cast("array<long>")).alias(MERGED)
    ).checkpoint(eager=True)
    fresh = new_rows.join(known, "ID_MUNICIP", "left").where(
        F.col(MERGED).isNull() | ~F.array_contains(MERGED, F.col("EXTRACT_ID")))
    delta = unit_week_counts(clean_notifications(fresh.drop(MERGED), municipalities)).select(*key, "cases").checkpoint(eager=True)
    merged_now = merged_after(fresh, known)
    touched = stored.join(delta.select(MUNICIPALITY).distinct(), MUNICIPALITY, "left_semi")
    first = F.row_number().over(Window.partitionBy(MUNICIPALITY).orderBy(UNIT, YEAR_WEEK)) == 1
    merged = (
        touched.select(*key, "cases").unionByName(delta).groupBy(*key).agg(F.sum("cases").cast("long").alias("cases"))
        .join(merged_now, MUNICIPALITY, "left").withColumn(MERGED, F.when(first, F.col(MERGED))).checkpoint(eager=True)
    )
    (merged.hint("rebalance", MUNICIPALITY).sortWithinPartitions(MUNICIPALITY, UNIT, YEAR_WEEK)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MUNICIPALITY).parquet(path))
    return read_stage(spark, root, "counts")


__all__ = [
    "build_city_results",
    "clean_notifications",
    "unit_week_counts",
    "build_stages",
    "merge_extracts",
    "quarantine_and_clean",
    "resume_city_build",
    "unit_points",
]
