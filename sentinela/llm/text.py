"""What the corpus operators share: words, the learning fold, and reading the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white-space characters.  In
#: Python, ``bytes.split()`` cuts UTF-8 text at exactly the same places.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` (one Parquet file or folder) under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def count_words(text: Column) -> Column:
    """Number of words of ``text`` as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD + "+")), F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def broadcast_if_small(rows: DataFrame, most: int = 100_000) -> DataFrame:
    """``rows``, marked for broadcast if a count shows at most ``most`` of them; else left to a shuffled join."""
    return F.broadcast(rows) if rows.count() <= most else rows
