"""Drift of coded columns: which weekly extract is coded differently from all before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.schema import EXPORT_COLUMNS


def _between(first: str, last: str) -> list[str]:
    return EXPORT_COLUMNS[EXPORT_COLUMNS.index(first):EXPORT_COLUMNS.index(last) + 1]


#: The columns that hold codes, in export order.
CODED_COLUMNS = ["ID_AGRAVO", *_between("CS_SEXO", "CS_ESCOL_N"), *_between("FEBRE", "TPAUTOCTO"), "CLASSI_FIN", "EVOLUCAO"]


def extract_drift(raw: DataFrame, columns: Sequence[str] = CODED_COLUMNS) -> DataFrame:
    """How far each extract's values of each column differ from those of all smaller extract ids together.

    Columns: extract_id, column_name, notifications, missing (nulls), new_values (distinct
    values no earlier row has) and distance (half the sum of differences between the shares of
    each value, null being one; null for the first extract).

    Rows are counted by value before anything is compared.  Half the differences of two
    distributions are what their smaller shares lack to one, so values that an extract
    doesn't have need no row in it.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns)))
    counts = raw.select(F.col("EXTRACT_ID").alias("extract_id"), cells.alias("cell")).groupBy("extract_id", "cell.column_name", "cell.value").agg(F.count("*").alias("n"))
    before = lambda *keys: Window.partitionBy(*keys).orderBy("extract_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = counts.withColumn("earlier", F.coalesce(F.sum("n").over(before("column_name", "value")), F.lit(0)))

    sizes = counts.groupBy("column_name", "extract_id").agg(F.sum("n").alias("notifications"))
    sizes = sizes.withColumn("all_earlier", F.sum("notifications").over(before("column_name")))
    shared = F.least(F.col("n") / F.col("notifications"), F.col("earlier") / F.col("all_earlier"))
    return seen.join(sizes, ["column_name", "extract_id"]).groupBy("extract_id", "column_name", "notifications").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.count(F.when(F.col("value").isNotNull() & (F.col("earlier") == 0), 1)).alias("new_values"),
        F.when(F.max("all_earlier").isNotNull(), F.greatest(F.lit(0.0), 1 - F.sum(shared))).alias("distance"))
