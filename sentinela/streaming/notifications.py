"""Streaming jobs over landed notification extracts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.operators.clean import clean_notifications
from sentinela.operators.counts import unit_week_counts
from sentinela.schema import MUNICIPALITY, NOTIFICATION_SCHEMA, UNIT, YEAR_WEEK
from sentinela.functions.weeks import split_week
from sentinela.sources.stages import ARRIVAL, add_to_stage, has_arrival, read_stage


def notification_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Notifications read as a stream from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(NOTIFICATION_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing)


def run_stream(writer, available_now: bool = True):
    """Start a streaming write; with ``available_now`` process what has landed and stop."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def clean_stage_sink(root: str, stream: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink adding cleaned rows to the clean stage under ``root``, each batch once.

    Rows are stored with the name of ``stream`` and their batch.  Only the first batch
    after a start can be one that an earlier run began, so only then is the stage asked
    for it, and what that run left is replaced.
    """
    seen = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrival = f"{stream} {batch_id}"
        begun = not seen and has_arrival(batch.sparkSession, root, "clean", arrival)
        add_to_stage(batch.withColumn(ARRIVAL, F.lit(arrival)), root, "clean", repeated=begun)
        seen.append(batch_id)

    return sink


def stream_clean_notifications(
    spark: SparkSession, landing: str, municipalities: DataFrame, root: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Clean extracts as they land and append them to the clean stage under ``root``, beside what is stored.

    ``checkpoint`` keeps the stream's progress and names it in the stage, so a restart from
    it neither loses nor repeats a row.  The municipality list is a static side of a
    stream-static semi join.
    """
    stream = notification_stream(spark, landing, max_files_per_trigger)
    clean = clean_notifications(stream, municipalities)
    writer = clean.writeStream.option("checkpointLocation", checkpoint).foreachBatch(clean_stage_sink(root, checkpoint))
    return run_stream(writer, available_now)


def read_clean_stream_output(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the clean stage under ``root``, streamed or not."""
    return read_stage(spark, root, "clean")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


BATCH = "batch_id"


def change_log_sink(path: str, columns: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink appending each micro-batch's changed keys to a log.

    Batches of an update-mode aggregation carry the new absolute values of
    the keys they changed.  Batch ``n`` is written to ``<path>/batch_id=n``,
    replacing only that folder, so replaying a batch after a failure writes
    the same files again: the sink is idempotent.  A batch costs in
    proportion to the keys it changed, never to the whole table.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")

    return sink


def latest_by_key(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current table of a change log: each key's values from its latest batch."""
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return _read_or_empty(spark, path, f"{schema}, {BATCH} long")


COUNTS_SCHEMA_DDL = "municipality_id long, unit_id long, year_week int, cases long"
TOTALS_SCHEMA_DDL = "municipality_id long, year_week int, cases long"


def stream_unit_week_counts(
    spark: SparkSession, landing: str, municipalities: DataFrame, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Keep the unit-week counts at ``out`` current as extracts land.

    A stateful streaming count (update mode) emits the changed keys of each
    micro-batch; late rows simply update their past week's key.
    """
    stream = notification_stream(spark, landing, max_files_per_trigger)
    counts = unit_week_counts(clean_notifications(stream, municipalities))
    writer = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(change_log_sink(out, [MUNICIPALITY, UNIT, YEAR_WEEK, "cases"]))
    )
    return run_stream(writer, available_now)


def stream_city_week_totals(
    spark: SparkSession, landing: str, municipalities: DataFrame, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Running weekly totals of valid cases per municipality at ``out``."""
    stream = notification_stream(spark, landing, max_files_per_trigger)
    clean = clean_notifications(stream, municipalities)
    valid = clean.where(F.col("SEM_NOT").isNotNull() & (F.col("ID_UNIDADE") >= 1000000))
    totals = valid.groupBy(F.col("ID_MUNICIP").alias(MUNICIPALITY), F.col("SEM_NOT").alias(YEAR_WEEK)).agg(
        F.count(F.lit(1)).alias("cases")
    )
    writer = (
        totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(change_log_sink(out, [MUNICIPALITY, YEAR_WEEK, "cases"]))
    )
    return run_stream(writer, available_now)


ALERTS_SCHEMA_DDL = (
    "municipality_id long, year_week int, week int, cases long, fence_lo double, fence_hi double, label string"
)


def alert_sink(path: str, band: DataFrame) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink logging the municipality-weeks whose running total is above the band.

    ``band`` holds ``fence_lo`` and ``fence_hi`` per (municipality, week) and
    is small (about 53 rows per municipality), joined to each batch of
    changed totals.  A municipality-week without history has a band of zero, so
    any case there is reported.  Like ``change_log_sink`` it writes one idempotent
    folder per batch.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("week", split_week(F.col(YEAR_WEEK))).join(
            band.select(MUNICIPALITY, "week", "fence_lo", "fence_hi"), [MUNICIPALITY, "week"], "left"
        ).fillna(0.0, ["fence_lo", "fence_hi"])
        high = rows.where(F.col("cases") > F.col("fence_hi")).select(
            MUNICIPALITY, YEAR_WEEK, "week", F.col("cases").cast("long"), "fence_lo", "fence_hi",
            F.lit("high").alias("label"),
        )
        high.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")

    return sink


def stream_anomaly_alerts(
    spark: SparkSession, landing: str, municipalities: DataFrame, band: DataFrame, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Alert when a municipality's running weekly total rises above its week's band."""
    stream = notification_stream(spark, landing, max_files_per_trigger)
    clean = clean_notifications(stream, municipalities)
    valid = clean.where(F.col("SEM_NOT").isNotNull() & (F.col("ID_UNIDADE") >= 1000000))
    totals = valid.groupBy(F.col("ID_MUNICIP").alias(MUNICIPALITY), F.col("SEM_NOT").alias(YEAR_WEEK)).agg(
        F.count(F.lit(1)).alias("cases")
    )
    writer = (
        totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(alert_sink(out, band))
    )
    return run_stream(writer, available_now)


def read_counts_log(spark: SparkSession, path: str) -> DataFrame:
    """Current unit-week counts kept by ``stream_unit_week_counts``."""
    log = read_log(spark, path, COUNTS_SCHEMA_DDL)
    return latest_by_key(log, [MUNICIPALITY, UNIT, YEAR_WEEK], ["cases"])


def read_totals_log(spark: SparkSession, path: str) -> DataFrame:
    """Current weekly totals kept by ``stream_city_week_totals``."""
    log = read_log(spark, path, TOTALS_SCHEMA_DDL)
    return latest_by_key(log, [MUNICIPALITY, YEAR_WEEK], ["cases"])


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """One alert per municipality-week: the batch that first raised it and the latest total."""
    log = read_log(spark, path, ALERTS_SCHEMA_DDL)
    values = ["week", "cases", "fence_lo", "fence_hi", "label"]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return log.groupBy(MUNICIPALITY, YEAR_WEEK).agg(latest, F.min(BATCH).alias("first_batch")).select(
        MUNICIPALITY, YEAR_WEEK, *[F.col(f"_v.{v}").alias(v) for v in values], "first_batch"
    )


__all__ = [
    "alert_sink",
    "change_log_sink",
    "latest_by_key",
    "notification_stream",
    "read_alerts",
    "read_clean_stream_output",
    "read_counts_log",
    "read_totals_log",
    "stream_anomaly_alerts",
    "stream_city_week_totals",
    "stream_clean_notifications",
    "stream_unit_week_counts",
]
