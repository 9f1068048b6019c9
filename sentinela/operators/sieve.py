"""Sieves: tell rows that surely have no partner from those that may, before wide rows are shuffled.

A sieve has one bit for every slot that a key falls into, stored as rows of 64-bit words.  Its size is
bounded (about 40 MB), so it is broadcast whatever the number of keys.  Keys that share a slot
pass together: what follows the rows that pass must be exact by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 2 ** 28
#: 64-bit words in a row of a sieve.
WORDS = 16


def sieve(keys: DataFrame) -> DataFrame:
    """The sieve of ``keys``, a table of one long column whose values are spread evenly, such as hashes."""
    slot = F.pmod(F.col(keys.columns[0]), F.lit(SLOTS).cast("long"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    placed = keys.select(F.floor(slot / (64 * WORDS)).alias("part"), F.floor(slot / 64 % WORDS).alias("word"), bit.alias("bit"))
    words = [F.coalesce(F.bit_or(F.when(F.col("word") == i, F.col("bit"))), F.lit(0)).alias(f"word_{i}") for i in range(WORDS)]
    return placed.where("part is not null").repartition("part").groupBy("part").agg(*words)


def repeated(keys: DataFrame) -> DataFrame:
    """The values of the one column of ``keys`` that occur more than once."""
    return keys.groupBy(*keys.columns).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")


def sift(rows: DataFrame, key: Column, kept: DataFrame, passing: bool = True) -> DataFrame:
    """The ``rows`` whose ``key`` passes the sieve ``kept``, or with ``passing`` false all others."""
    slot = F.col("_slot")
    word = F.array(*(f"word_{i}" for i in range(WORDS)))[F.floor(slot / 64 % WORDS).cast("int")]
    found = (F.floor(slot / (64 * WORDS)) == F.col("part")) & (F.getbit(word, (slot % 64).cast("int")) == 1)
    placed = rows.withColumn("_slot", F.pmod(key, F.lit(SLOTS).cast("long")))
    return placed.join(F.broadcast(kept), found, "left_semi" if passing else "left_anti").drop("_slot")
