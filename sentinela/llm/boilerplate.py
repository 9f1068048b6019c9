"""Removing lines that many sites share (licence notices, menus, copied blocks).

How widely a line is spread is the number of distinct sites it occurs on.  One
pass sketches that number for every line with HyperLogLog, which merges while
rows are still on their way, so a line that fills a third of the corpus costs no
more than another.  Only lines whose estimate lies near the threshold are counted
exactly.

A long line hardly recurs by chance, so two sites are enough to call it shared.
Short lines ("Home", "Thank you.") need many.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.llm.text import count_words
from sentinela.session import checkpoint_root


def _line(text: Column) -> Column:
    """What makes two lines the same: their text without white space at either end."""
    return F.btrim(text, F.lit(" \t\r\f\x0b"))


def spread_lines(lines: DataFrame, min_sites: int, precision: int = 9, long: str = "false") -> DataFrame:
    """The ``line`` hashes of ``lines`` (line, site) on at least ``min_sites`` distinct sites.

    Lines for which the SQL condition ``long`` holds need two distinct sites only.

    A sketch of 2**precision registers is off by more than four standard errors
    once in 16,000 lines; estimates closer than that to the threshold are replaced
    by exact distinct counts.  Null sites count as one site of their own.
    """
    margin = 4 * 1.04 / math.sqrt(2 ** precision)
    site = F.coalesce(F.xxhash64("site"), F.lit(0))
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site, F.lit(precision))).alias("sites"),
        (F.max(F.expr(long)) & (F.min(site) < F.max(site))).alias("long"),
    ).where(F.col("long") | (F.col("sites") >= math.floor(min_sites * (1 - margin)))).checkpoint()
    sure = F.col("long") | (F.col("sites") > math.ceil(min_sites * (1 + margin)))
    near = lines.join(spread.where(~sure), "line", "left_semi").select("line", site.alias("site")).distinct()
    near = near.groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites)
    return spread.where(sure).select("line").unionByName(near.select("line"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, site: str = "source", long_words: int = 50) -> DataFrame:
    """``docs`` without the lines found on ``min_sites`` or more distinct values of ``site``.

    Lines of ``long_words`` or more words go from two distinct values on.

    The occurrence in the smallest doc_id stays, so no passage leaves the corpus
    altogether.  Lines end at a line feed and are compared without outer white
    space; blank lines are never removed.  All columns of ``docs`` are returned,
    plus n_lines and n_removed (a column of these names is replaced).  Documents
    stay even if no line remains (their text is then empty), null texts stay null
    and rows without doc_id are compared but count as last.  Rows that repeat both
    doc_id and text keep or lose the same lines.
    """
    checkpoint_root(docs.sparkSession)
    key = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    lines = docs.select(key.alias("key"), F.col(site).alias("site"), F.posexplode(F.transform(
        F.split("text", "\n"), lambda x: F.when(_line(x) != "", F.struct(
            F.xxhash64(_line(x)).alias("line"), (count_words(x) >= long_words).alias("long"))))).alias("at", "found")).where("found is not null")
    lines = lines.select("key", "site", "at", "found.*").checkpoint()
    shared = spread_lines(lines.select("line", "site", "long"), min_sites, long="long").checkpoint()
    seen = lines.join(shared, "line").select("line", F.struct("key", "at").alias("place")).checkpoint()
    first = seen.groupBy("line").agg(F.min("place").alias("first")).checkpoint()  # so the join below can split a very common line
    gone = seen.join(first, "line").where("place <> first").groupBy("place.key").agg(F.collect_set("place.at").alias("gone"))

    kept = docs.select(key.alias("key"), F.struct("*").alias("row")).join(
        gone.withColumnRenamed("key", "in"), F.col("key").eqNullSafe(F.col("in")), "left").withColumn("text", F.col("row.text"))
    flags = F.map_from_arrays("gone", F.array_repeat(F.lit(True), F.size("gone")))
    clean = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(
        F.filter(F.split("text", "\n"), lambda x, i: F.element_at(flags, i).isNull()), "\n"))
    made = F.struct(
        clean.alias("text"), F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"),
        F.coalesce(F.array_size("gone"), F.lit(0)).alias("n_removed"))
    others = [f"row.`{c}`" for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    return kept.select("row", made.alias("made")).select(*others, "made.*")
