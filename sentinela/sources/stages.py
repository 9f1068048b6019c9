"""The stage store: clean, counts and panel tables, one partition per municipality.

Each stage lives under ``<root>/<stage>`` as Parquet partitioned by its
municipality column.  Writes use dynamic partition overwrite, so writing a
table replaces exactly the municipalities it holds; a partition directory is
committed by one rename, so a municipality is either fully stored or absent.
Readers filter on the partition column, which Spark turns into partition
pruning: only the chosen municipalities' files are listed and read.

Before a write, rows are rebalanced on the municipality column: adaptive
execution splits a municipality holding a large share of all rows into
several files and packs small municipalities together.  It goes by compressed
bytes, of which the wide rows of the clean stage have few for the memory they take
to sort, so many of those are dealt by their number instead.  Within a file rows
are sorted by week (and unit), so Parquet row-group statistics let a week
filter skip most of a large municipality's data.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.schema import CLEAN_SCHEMA, COUNTS_SCHEMA, MUNICIPALITY, PANEL_SCHEMA, UNIT, YEAR_WEEK


@dataclass(frozen=True)
class Stage:
    name: str
    schema: T.StructType
    partition: str
    order: tuple[str, ...] = ()
    wide: bool = False


STAGES = {
    "clean": Stage("clean", CLEAN_SCHEMA, "ID_MUNICIP", ("SEM_NOT", "ID_UNIDADE"), wide=True),
    "counts": Stage("counts", COUNTS_SCHEMA, MUNICIPALITY, (UNIT, YEAR_WEEK)),
    "panel": Stage("panel", PANEL_SCHEMA, MUNICIPALITY, (UNIT, YEAR_WEEK)),
}


#: About how many rows of a wide stage one task sorts, in some 300 MB.
TASK_ROWS = 500_000

#: Column of the clean stage's later additions; ``read_stage`` passes over it.
ARRIVAL = "arrival"


def stage_path(root: str, stage: str) -> str:
    return f"{root.rstrip('/')}/{stage}"


def _arranged(df: DataFrame, spec: Stage, extra: Sequence[str]) -> DataFrame:
    """The columns of a stage, and any ``extra`` ones, dealt by municipality and sorted within files."""
    out = df.select(*spec.schema.fieldNames(), *extra)
    rows = out.count() if spec.wide else 0
    if rows > TASK_ROWS:
        tasks = max(math.ceil(rows / TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism)
        out = out.repartitionByRange(tasks, spec.partition, *spec.order)
    else:
        out = out.hint("rebalance", spec.partition)
    return out.sortWithinPartitions(spec.partition, *spec.order) if spec.order else out


def write_stage(df: DataFrame, root: str, stage: str, fmt: str = "parquet", extra: Sequence[str] = ()) -> None:
    """Store ``df`` as ``stage``, replacing only the municipalities present in ``df``.

    Text is written as UTF-8 (Parquet strings; CSV with an explicit
    encoding).  Rows within each file keep the stage's sort order.  ``extra``
    columns are stored too; ``read_stage`` passes over them.
    """
    spec = STAGES[stage]
    writer = (
        _arranged(df, spec, extra).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(spec.partition)
        .format(fmt)
    )
    if fmt == "csv":
        writer = writer.option("header", True).option("encoding", "UTF-8")
    writer.save(stage_path(root, stage))


def add_to_stage(df: DataFrame, root: str, stage: str, repeated: bool = False) -> None:
    """Add the rows of ``df`` to ``stage`` as new Parquet files, leaving stored ones as they are.

    ``df`` has one column more than the stage, ``arrival``, naming the delivery that
    brought a row.  With ``repeated``, an attempt that was stopped may have stored part of
    these deliveries: the municipalities in ``df`` are then written anew without what it left.
    """
    spec = STAGES[stage]
    if not repeated:
        _arranged(df, spec, [ARRIVAL]).write.mode("append").partitionBy(spec.partition).parquet(stage_path(root, stage))
        return
    stored = _with_arrival(df.sparkSession, root, spec)
    touched = stored.join(df.select(spec.partition).distinct(), spec.partition, "left_semi")
    kept = touched.join(df.select(ARRIVAL).distinct(), ARRIVAL, "left_anti").checkpoint()
    write_stage(kept.unionByName(df.select(*kept.columns)), root, stage, extra=(ARRIVAL,))


def has_arrival(spark: SparkSession, root: str, stage: str, arrival: str) -> bool:
    """Whether ``stage`` holds rows of that delivery; file statistics rule most files out."""
    return not _with_arrival(spark, root, STAGES[stage]).where(F.col(ARRIVAL) == arrival).isEmpty()


def _with_arrival(spark: SparkSession, root: str, spec: Stage) -> DataFrame:
    schema = T.StructType([*spec.schema, T.StructField(ARRIVAL, T.StringType())])
    return _read_or_empty(spark.read.schema(schema).format("parquet"), stage_path(root, spec.name), schema)


def _read_or_empty(reader: DataFrameReader, path: str, schema: T.StructType) -> DataFrame:
    try:
        return reader.load(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return SparkSession.active().createDataFrame([], schema)


def read_stage(
    spark: SparkSession, root: str, stage: str, ids: Iterable[int] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The stored ``stage`` for ``ids`` (default all); only their partitions are read.

    A stage never written reads as an empty table with the stage's schema.
    """
    spec = STAGES[stage]
    reader = spark.read.schema(spec.schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("encoding", "UTF-8")
    df = _read_or_empty(reader, stage_path(root, stage), spec.schema)
    if ids is not None:
        df = df.where(F.col(spec.partition).isin([int(i) for i in ids]))
    return df.select(*spec.schema.fieldNames())


def _partition_values(spark: SparkSession, path: str, column: str) -> list[int] | None:
    """Values of ``column=<value>`` folders directly under ``path`` that hold a data file.

    Uses the Hadoop file system of the path, so only directory metadata is
    read (one entry per municipality), never the stored files.  Returns
    None when the file system cannot be reached this way.
    """
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        prefix = f"{column}="
        values = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                files = [f for f in fs.listStatus(status.getPath()) if not f.getPath().getName().startswith(("_", "."))]
                if files:
                    values.append(int(name[len(prefix):]))
        return values
    except Exception:
        return None


def stored_ids(spark: SparkSession, root: str, stage: str) -> DataFrame:
    """Municipalities that have ``stage`` stored, as a one-column ``municipality_id`` table.

    A stored municipality is a committed partition folder; listing the
    folders costs one metadata call per municipality.  If the file system
    cannot be listed directly, the stage's partition column is read instead.
    """
    spec = STAGES[stage]
    values = _partition_values(spark, stage_path(root, stage), spec.partition)
    if values is not None:
        return spark.createDataFrame([(v,) for v in sorted(values)], f"{MUNICIPALITY} long")
    return read_stage(spark, root, stage).select(F.col(spec.partition).cast("long").alias(MUNICIPALITY)).distinct()


def list_cities(stored: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Municipalities of the list that have results, a semi join on the stored ids."""
    return municipalities.join(stored.select(MUNICIPALITY).distinct(), MUNICIPALITY, "left_semi")


def materialize_missing(df: DataFrame, root: str, stage: str) -> DataFrame:
    """Store ``df`` only for municipalities whose ``stage`` is not stored yet.

    Stored municipalities are removed with an anti join before the write,
    so their partitions are never rewritten.  Returns the municipality ids
    this call stored, as a small table computed from the stage listing
    before and after the write (the ids listed before are checkpointed so
    the comparison is not re-evaluated after the write).
    """
    spark = df.sparkSession
    spec = STAGES[stage]
    before = stored_ids(spark, root, stage).checkpoint(eager=True)
    todo = df.join(before.select(F.col(MUNICIPALITY).alias(spec.partition)), spec.partition, "left_anti")
    write_stage(todo, root, stage)
    after = stored_ids(spark, root, stage)
    return after.join(before, MUNICIPALITY, "left_anti")
