"""Scan of raw notification extracts as exported: comma-separated ISO-8859-1 text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.schema import NOTIFICATION_SCHEMA

# ISO formats of the export's dates and landing timestamps (microseconds, offset).
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def scan_notifications(
    spark: SparkSession,
    paths: str | Sequence[str],
    encoding: str = "ISO-8859-1",
    timestamp_format: str = TIMESTAMP_FORMAT,
) -> DataFrame:
    """Read extracts with a header under the declared 58-column schema.

    The header must name the declared columns in order (``enforceSchema``
    off), and any value that does not parse fails the read (``FAILFAST``).
    Spark parses only the columns a query asks for, so the scan first reads every
    value once: an unfit file yields an error here, never a partial table later.
    Store the result if it is read more than once.  Empty fields are nulls, and
    white space around values is kept as written.  The CSV source splits large
    files across tasks.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    rows = (
        spark.read.schema(NOTIFICATION_SCHEMA)
        .option("header", True)
        .option("encoding", encoding)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", timestamp_format)
        .csv(paths)
    )
    rows.agg(F.bit_xor(F.xxhash64(*rows.columns))).collect()
    return rows


def write_notifications_csv(
    df: DataFrame, path: str, encoding: str = "ISO-8859-1", timestamp_format: str = TIMESTAMP_FORMAT
) -> None:
    """Write notifications in the export's text layout, the inverse of the scan."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", encoding)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )
