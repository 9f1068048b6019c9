"""Mixing document sources to target weights.

Each source gets a target number of words.  Its documents are dealt into blocks
by a hash, the blocks are put in a random but repeatable order, and the source
gives whole passes over its blocks plus the first blocks of one more pass,
filled up with single documents of the blocks that follow.  The blocks that all
sources give are then spread over output shards: a splitting tree halves the
shards again and again and draws from the multivariate hypergeometric
distribution how many blocks of each source go left, so each shard's composition
is that of a random draw without replacement while every source's blocks are
used exactly as often as planned.  Shards take their blocks from each source's
order in turn and put their own documents in random order, so no global shuffle
of rows is needed.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sentinela.llm.text import broadcast_if_small, count_words
from sentinela.session import checkpoint_root


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``sources`` (one row each: source, size) with the words each is to give, as ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size by them.  No target exceeds ``most`` times its source's size;
    what a source cannot give is shared again among the others.  That ends at one
    level L with target = min(most * size, L * weight): going through the sources
    from the smallest ``most * size / weight``, L is the largest share per unit of
    weight that is left over at any of them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    tight = Window.orderBy("room", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    return (
        sources.withColumn("weight", weight)
        .withColumn("room", most * F.col("size") / F.col("weight"))
        .withColumn("spent", F.coalesce(F.sum(most * F.col("size")).over(tight.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(tight.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("size").over(every) - F.col("spent")) / F.col("open"))
        .withColumn("target", F.least(most * F.col("size"), F.max("level").over(every) * F.col("weight")))
        .drop("room", "spent", "open", "level")
    )


def _draw(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """A hypergeometric count: how many of ``drawn`` out of ``total`` items are among the ``marked``.

    The inverse of the distribution function at ``chance``.  Probabilities follow
    from each other by a ratio, kept as logarithms; a first fold sums them up and
    a second stops at the wanted share.  Only counts within twelve standard
    deviations (and 30) of the mean are gone through: what lies outside is less
    likely than a double can tell from nothing.
    """
    share = marked / F.greatest(total, F.lit(1))
    mean, width = drawn * share, 12 * F.sqrt(drawn * share * (1 - share)) + 30
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - width)).cast("long")
    high = F.least(drawn, marked, F.ceil(mean + width)).cast("long")
    counts = F.sequence(low, high)

    def following(k: Column, log: Column) -> Column:
        up = (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))
        return F.when(k < high, log + F.log(up)).otherwise(log)

    top = F.aggregate(
        counts, F.struct(F.lit(0.0).alias("log"), F.lit(0.0).alias("top"), F.lit(0.0).alias("sum")),
        lambda s, k: F.struct(
            following(k, s["log"]).alias("log"), F.greatest(s["top"], s["log"]).alias("top"),
            (s["sum"] * F.exp(s["top"] - F.greatest(s["top"], s["log"])) + F.exp(s["log"] - F.greatest(s["top"], s["log"]))).alias("sum")),
    )
    return F.aggregate(
        counts, F.struct(F.lit(0.0).alias("log"), F.lit(0.0).alias("sum"), low.alias("count"), top.alias("all")),
        lambda s, k: F.struct(
            following(k, s["log"]).alias("log"), (s["sum"] + F.exp(s["log"] - s["all"]["top"])).alias("sum"),
            F.when(s["sum"] < chance * s["all"]["sum"], k).otherwise(s["count"]).alias("count"), s["all"].alias("all")),
        lambda s: s["count"],
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal each source's blocks out to ``shards`` by the splitting tree.

    ``quotas`` has one row per source (source, blocks).  Returns shard, source and
    the number of ``blocks`` that the shard takes of it.  Per source they add up to
    its quota, and all shards have the same number of blocks, give or take one.
    """
    long = T.LongType()
    tree = quotas.agg(F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", "blocks"))).alias("all")).select(
        F.lit(0).cast(long).alias("low"), F.lit(shards).cast(long).alias("high"),
        F.transform("all", lambda x: x["source"]).alias("sources"), F.transform("all", lambda x: x["blocks"].cast(long)).alias("blocks"),
        F.aggregate("all", F.lit(0).cast(long), lambda s, x: s + x["blocks"]).alias("total"))
    upto = lambda shard: F.floor(shard * F.col("total") / shards).cast(long)
    for level in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        if level == 10:
            tree = tree.repartition("low")
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast(long)
        chance = lambda i: F.pmod(F.xxhash64(F.lit(seed), "low", "high", i), F.lit(1 << 52)) / F.lit(float(1 << 52))
        start = F.struct(
            (upto(F.col("high")) - upto(F.col("low"))).alias("total"), (upto(middle) - upto(F.col("low"))).alias("drawn"),
            F.array().cast("array<bigint>").alias("left"))

        def deal(s: Column, i: Column) -> Column:
            marked = F.get("blocks", i)
            here = _draw(s["total"], marked, s["drawn"], chance(i))
            return F.struct((s["total"] - marked).alias("total"), (s["drawn"] - here).alias("drawn"), F.array_append(s["left"], here).alias("left"))

        dealt = F.aggregate(F.sequence(F.lit(0), F.size("blocks") - 1), start, deal, lambda s: s["left"])
        halves = tree.withColumn("left", F.when(F.col("high") - F.col("low") > 1, dealt))
        tree = halves.select("sources", "total", F.explode(F.when(F.col("left").isNull(), F.array(F.struct("low", "high", "blocks"))).otherwise(F.array(
            F.struct("low", middle.alias("high"), F.col("left").alias("blocks")),
            F.struct(middle.alias("low"), "high", F.zip_with("blocks", "left", lambda a, b: a - b).alias("blocks")),
        ))).alias("half")).select("sources", "total", "half.*")
    return tree.select(F.col("low").cast("int").alias("shard"), F.explode(F.arrays_zip("sources", "blocks")).alias("x")).select(
        "shard", F.col("x.sources").alias("source"), F.col("x.blocks").alias("blocks"))


def fill_up(units: DataFrame, state: DataFrame) -> DataFrame:
    """The documents that fill the words still ``left`` to each source, as source, block and ``id`` (doc_id).

    ``units`` has source, block, turn (which orders the blocks), doc_id and words;
    ``state`` has the source as ``of``, ``left`` and ``past``, the turn after which
    to start (null for the first).  Blocks are tried in turn, and in each the
    documents from the longest down while they still fit.

    Each round goes on to the first block that has more than fits.  What that
    block leaves open is less than half of what was open before, so rounds are few.
    """
    turns = Window.partitionBy("source").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    fits = lambda s, x: F.when(x["words"] <= s["left"], F.struct(
        (s["left"] - x["words"]).alias("left"), F.array_append(s["ids"], x["id"]).alias("ids"))).otherwise(s)
    ids = F.array().cast("array<struct<doc_id:bigint>>")
    found = []
    while not found or not state.isEmpty():
        open_ = units.join(broadcast_if_small(state), F.col("source").eqNullSafe(F.col("of")) & (F.col("past").isNull() | (F.col("turn") > F.col("past")))).where(
            (F.col("words") > 0) & (F.col("words") <= F.col("left")))
        blocks = open_.groupBy("source", "block", "turn").agg(F.sum("words").alias("all"), F.first("left").alias("left"))
        blocks = blocks.withColumn("left", F.col("left") - F.coalesce(F.sum("all").over(turns), F.lit(0))).where("left > 0").select(
            F.col("source").alias("from"), F.col("block").alias("in"), "all", F.col("left").alias("room"))
        taken = (
            open_.join(blocks, F.col("source").eqNullSafe(F.col("from")) & (F.col("block") == F.col("in")))
            .groupBy("source", "block", "turn", "all", "room").agg(F.sort_array(F.collect_list(F.struct("words", F.struct("doc_id").alias("id"))), asc=False).alias("docs"))
            .withColumn("taken", F.aggregate("docs", F.struct(F.col("room").alias("left"), ids.alias("ids")), fits)).drop("docs").checkpoint()
        )
        found.append(taken.select("source", "block", F.explode("taken.ids").alias("id")))
        state = taken.where("all > room and taken.left > 0").select(F.col("source").alias("of"), "taken.left", F.col("turn").alias("past"))
    return reduce(DataFrame.unionByName, found).select("source", "block", "id.doc_id")


def plan_mix(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0,
    block_docs: int = 512, shard_blocks: int = 16, seed: int = 0,
) -> DataFrame:
    """How often, and into which shards, the mix takes every document.

    One row per row of ``docs``: doc_id, source, size (words; 0 for null text),
    source_size, target (both of its source) and ``shards``, the output shard of
    each copy taken (empty if none).  The pass that would take a source over
    its target stops at a block, and from there on single documents are taken, in
    each block from the longest down, until none that is left still fits.  Rows
    that repeat doc_id and source are taken together.  Empty texts weigh nothing
    and go wherever their block goes.  The plan depends on the rows and ``seed``
    only, so reruns agree.
    """
    checkpoint_root(docs.sparkSession)
    by_source = Window.partitionBy("source")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), count_words(F.col("text")).alias("size")).checkpoint()
    units = rows.groupBy("doc_id", "source").agg(F.sum("size").alias("words"))
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs"))
    sources = source_targets(sources, weights, most).select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "target", F.ceil(F.col("docs") / block_docs).alias("parts"),
        F.floor(F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0)).alias("passes"),
    ).withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")).checkpoint()
    sources = broadcast_if_small(sources)

    same = F.col("source").eqNullSafe(F.col("of"))
    units = units.join(sources, same).withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("parts"))).drop("of")
    units = units.withColumn("turn", F.struct(F.xxhash64(F.lit(seed + 1), "block").alias("hash"), "block")).checkpoint()
    blocks = units.groupBy("source", "block", "turn").agg(F.sum("words").alias("words"), F.first("passes").alias("passes"), F.first("rest").alias("rest"))
    before = F.coalesce(F.sum("words").over(by_source.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.withColumn("left", F.col("rest") - before).withColumn("again", (F.col("left") > 0) & (F.col("left") >= F.col("words"))).checkpoint()
    state = blocks.groupBy(F.col("source").alias("of")).agg(
        (F.first("rest") - F.coalesce(F.sum(F.when(F.col("again"), F.col("words"))), F.lit(0))).alias("left"),
        F.max(F.when(F.col("again"), F.col("turn"))).alias("past")).where("left > 0").checkpoint()
    picked = fill_up(units.select("source", "block", "turn", "doc_id", "words"), state).checkpoint()

    given = F.col("passes") + F.col("again").cast("long")
    copies = blocks.where(given > 0).select("source", "block", F.explode(F.sequence(F.lit(1).cast("long"), given)).alias("copy"), F.lit(False).alias("part")).unionByName(
        picked.select("source", "block").distinct().select("source", "block", F.lit(0).cast("long").alias("copy"), F.lit(True).alias("part")))
    taken = copies.groupBy("source").agg(F.count("*").alias("blocks")).checkpoint()
    total = taken.agg(F.sum("blocks")).first()[0] or 0
    quotas = split_quotas(taken, max(1, math.ceil(total / shard_blocks)), seed)
    before = F.coalesce(F.sum("blocks").over(by_source.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    seats = quotas.withColumn("from", before).where("blocks > 0").select(
        F.col("source").alias("of"), "shard", F.explode(F.sequence(F.col("from") + 1, F.col("from") + F.col("blocks"))).alias("seat"))
    placed = copies.withColumn("at", F.row_number().over(by_source.orderBy(F.xxhash64(F.lit(seed + 2), "block", "copy"), "block", "copy"))).join(
        seats, same & (F.col("at") == F.col("seat")))
    placed = placed.groupBy("source", "block").agg(
        F.array_sort(F.collect_list(F.when(~F.col("part"), F.col("shard")))).alias("whole"), F.max(F.when(F.col("part"), F.col("shard"))).alias("partial")
    ).select(F.col("source").alias("of"), F.col("block").alias("in"), "whole", "partial")

    picked = picked.select(F.col("source").alias("of"), F.struct("doc_id").alias("id"), F.lit(True).alias("fits"))
    located = rows.join(sources, same).withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("parts"))).drop("of")
    located = located.join(placed, same & (F.col("block") == F.col("in")), "left").drop("of")
    located = located.join(picked, same & F.col("doc_id").eqNullSafe(F.col("id.doc_id")), "left")
    none = F.array().cast("array<int>")
    return located.select("doc_id", "source", "size", "source_size", "target", F.concat(
        F.coalesce("whole", none), F.when(F.col("fits") & F.col("partial").isNotNull(), F.array("partial")).otherwise(none)).alias("shards"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row per copy that the mix takes.

    Rows lie in the shard order of ``plan_mix`` (same ``options``), each shard in
    random order.  Other columns of ``docs`` pass through whatever their names.
    """
    plan = plan_mix(docs, **options).where("size(shards) > 0").select(
        F.struct("doc_id", "source").alias("key"), "shards").dropDuplicates(["key"])
    rows = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source")).alias("key"), F.struct("*").alias("row"))
    taken = rows.join(plan, rows["key"].eqNullSafe(plan["key"])).select("row", F.posexplode("shards").alias("copy", "shard"))
    return taken.repartition("shard").sortWithinPartitions("shard", F.xxhash64("row.doc_id", "copy")).select("row.*")
