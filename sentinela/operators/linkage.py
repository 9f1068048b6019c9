"""Record linkage: notifications that were corrected and sent again, so that no patient counts twice.

Exact comparison misses a corrected copy.  Here each record is reduced to a hash for every
group of columns that tends to be corrected together, and two records are compared by
which groups agree.  How much an agreement says is learned from the data: how often
unrelated records of a municipality agree by chance is counted, and how often copies do is
estimated by expectation maximization (the Fellegi-Sunter model).

Only records of one municipality that agree on two of onset, birth date and symptoms are
compared, or on dates and age where these are missing.  A correction may touch any one of them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.operators.components import connected_components
from sentinela.operators.sieve import sieve, sift
from sentinela.schema import EXPORT_COLUMNS
from sentinela.session import checkpoint_root


def _from(first: str, last: str) -> list[str]:
    return EXPORT_COLUMNS[EXPORT_COLUMNS.index(first):EXPORT_COLUMNS.index(last) + 1]


#: The columns compared, in groups that agree or differ as a whole.
GROUPS = {
    "onset": ["DT_SIN_PRI"], "birth": ["DT_NASC"], "symptoms": _from("FEBRE", "DOR_RETRO"),
    "notified": ["DT_NOTIFIC"], "unit": ["ID_UNIDADE"], "age": ["NU_IDADE_N"], "sex": ["CS_SEXO", "CS_GESTANT"],
    "background": ["CS_RACA", "CS_ESCOL_N"], "residence": ["ID_MN_RESI"], "investigated": ["DT_INVEST"],
    "conditions": _from("DIABETES", "AUTO_IMUNE"), "tests": _from("RESUL_SORO", "IMUNOH_N"),
    "course": ["HOSPITALIZ", *_from("TPAUTOCTO", "COMUNINF")], "result": ["CLASSI_FIN", "EVOLUCAO"], "closed": ["DT_ENCERRA"],
}
#: Records that agree on all groups of a line, none of them missing, are compared.
BLOCKS = [("onset", "birth"), ("onset", "symptoms"), ("birth", "symptoms"), ("notified", "symptoms"), ("onset", "notified", "age")]
#: Partners each record is compared with in a block, next to it in the order of all groups.
NEIGHBORS = 10
LEAST_LIKELY = 0.95
#: Records that one task compares, about; municipalities with more are dealt out by block instead.
TASK_RECORDS = 50_000
#: What stands for a group without a value: less than every code.
MISSING = -(2 ** 31)


def _code(columns: list[str]) -> Column:
    """32 bits of a hash of ``columns``; ``MISSING`` if all are null."""
    nulls = list(map(F.isnull, columns))
    code = F.greatest(F.shiftright(F.xxhash64(F.array(*nulls), *columns), 32), F.lit(MISSING + 1).cast("long"))
    return F.when(reduce(Column.__and__, nulls), F.lit(MISSING).cast("long")).otherwise(code)


PACKED = [f"codes_{i}" for i in range((len(GROUPS) + 1) // 2)]


def _packed() -> list[Column]:
    """The codes of all groups, two in a number, so that numbers sort as the codes do."""
    codes = [_code(c) for c in GROUPS.values()]
    codes += [F.lit(MISSING).cast("long")] * (len(codes) % 2)
    pairs = zip(codes[::2], codes[1::2])
    return [F.shiftleft(one, 32).bitwiseOR(two - MISSING).alias(name) for name, (one, two) in zip(PACKED, pairs)]


def _half(packed: Column, i: int) -> Column:
    """The code of group ``i`` from the number that holds it, counted from 0 for ``MISSING``."""
    return packed.bitwiseAND(F.lit(2 ** 32 - 1)) if i % 2 else F.shiftright(packed, 32) - MISSING


def coded_records(records: DataFrame) -> list[DataFrame]:
    """record_id, city and the packed codes of ``records``, in two tables that share no municipality.

    In the first all records of a municipality lie in one partition, so whatever is grouped
    by municipality and more needs no further shuffle.  The second has the municipalities
    too large for that.
    """
    coded = records.select("record_id", F.col("ID_MUNICIP").alias("city"), *_packed()).checkpoint()
    sizes = coded.groupBy(F.col("city").alias("large")).agg(F.count("*").alias("n")).checkpoint()
    large = F.broadcast(sizes.where(F.col("n") > TASK_RECORDS).select("large"))
    rest = sizes.where(F.col("n") <= TASK_RECORDS).agg(F.sum("n")).first()[0] or 0
    same = F.col("city").eqNullSafe(F.col("large"))
    return [coded.join(large, same, "left_anti").repartition(rest // TASK_RECORDS + 1, "city"), coded.join(large, same, "left_semi")]


def candidate_pairs(coded: DataFrame) -> DataFrame:
    """a, b (record ids) and agree (one bit a group) of the pairs of ``coded`` records worth comparing.

    Groups null in both agree.  In a block each record meets the ``NEIGHBORS`` that follow
    it, so a crowded block costs no more per record than a small one; copies lie close
    together in it.
    """
    at = {g: _half(F.col(PACKED[i // 2]), i) for i, g in enumerate(GROUPS)}
    keys = [F.when(F.least(*(at[g] for g in groups)) > 0, F.xxhash64(F.lit(i), *(at[g] for g in groups))) for i, groups in enumerate(BLOCKS)]
    placed = coded.select("*", F.explode(F.array(*keys)).alias("block")).where("block is not null")
    order = Window.partitionBy("city", "block").orderBy(*PACKED, "record_id").rowsBetween(1, NEIGHBORS)
    met = placed.withColumn("others", F.collect_list(F.struct("record_id", *PACKED)).over(order)).withColumn("other", F.explode("others"))
    differ = [F.col(c).bitwiseXOR(F.col(f"other.{c}")) for c in PACKED]
    halves = [F.lit(2 ** 32 - 1), F.lit(-(2 ** 32))]
    agree = sum((F.when(differ[i // 2].bitwiseAND(halves[i % 2 == 0]) == 0, 1 << i).otherwise(0) for i in range(len(GROUPS))), F.lit(0))
    found = met.select("city", F.least("record_id", "other.record_id").alias("a"), F.greatest("record_id", "other.record_id").alias("b"), agree.alias("agree"))
    return found.distinct().drop("city")


def chance_agreement(tables: list[DataFrame]) -> np.ndarray:
    """For each group, the chance that two records of one municipality agree on it.

    ``tables`` are those of ``coded_records``.
    """
    same, pairs = np.zeros(len(GROUPS)), 0.0
    for coded in tables:
        cells = F.explode(F.array(*(_half(F.col(PACKED[i // 2]), i) + (i << 32) for i in range(len(GROUPS)))))
        counts = coded.select("city", cells.alias("cell")).groupBy("city", "cell").agg(F.count("*").cast("double").alias("n"))
        for i, n in counts.groupBy(F.shiftright("cell", 32).alias("i")).agg(F.sum(F.col("n") * (F.col("n") - 1))).collect():
            same[i] += n
        sizes = coded.groupBy("city").agg(F.count("*").cast("double").alias("n"))
        pairs += sizes.agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0] or 0
    return np.clip(same / pairs if pairs else np.full(len(GROUPS), 0.5), 1e-6, 1 - 1e-6)


def match_probability(patterns: np.ndarray, n: np.ndarray, chance: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How likely pairs with each of ``patterns`` (rows of 0 and 1, seen ``n`` times) are copies.

    Learns the share of copies and how often their groups agree; ``chance`` says how often
    those of unrelated records do.  That a pair agrees on the groups of a block only
    made it a candidate, so it doesn't count against chance.
    """
    share, agree = 0.5, np.full(len(chance), 0.9)
    names, by_chance = list(GROUPS), np.zeros(len(patterns))
    for block in BLOCKS:
        mine = np.isin(names, block)
        odds = np.prod(np.where(patterns, np.where(mine, 1, chance), 1 - chance), axis=1)
        by_chance = np.maximum(by_chance, np.where(patterns[:, mine].all(axis=1), odds, 0))
    for _ in range(rounds):
        copies = share * np.prod(np.where(patterns, agree, 1 - agree), axis=1)
        likely = copies / (copies + (1 - share) * by_chance)
        total = (n * likely).sum()
        share = np.clip(total / n.sum(), 1e-6, 1 - 1e-6)
        agree = np.clip((n * likely) @ patterns / max(total, 1e-9), 0.01, 0.9999)
    return likely


def link_notifications(records: DataFrame, least: float = LEAST_LIKELY) -> DataFrame:
    """``records`` with notification_id, the smallest record_id among those judged the same notification.

    ``records`` has a unique long record_id and the export columns; others are passed on.
    Pairs that are copies with a probability of ``least`` or more are linked, and links
    connect whole groups.  Only codes and ids are shuffled to find them, and of the records
    themselves only those linked.  A table of agreement patterns, at most 2 to the number of
    groups, is all that reaches the driver.  ``records`` is read three times, so store it
    first if it is costly to compute.
    """
    checkpoint_root(records.sparkSession)
    coded = coded_records(records)
    pairs = reduce(DataFrame.unionByName, map(candidate_pairs, coded)).checkpoint()
    seen = pairs.groupBy("agree").agg(F.count("*").alias("n")).toPandas()
    patterns = (seen["agree"].to_numpy()[:, None] >> np.arange(len(GROUPS))) & 1
    likely = match_probability(patterns, seen["n"].to_numpy(float), chance_agreement(coded)) if len(seen) else np.zeros(0)
    chosen = records.sparkSession.createDataFrame([(int(a),) for a in seen["agree"][likely >= least]], "agree int")
    groups = connected_components(pairs.join(F.broadcast(chosen), "agree").select("a", "b"))
    linked = groups.select(F.col("node").alias("record_id"), F.col("component").alias("notification_id"))
    key = F.xxhash64("record_id")
    partners = sieve(linked.select(key.alias("key")))
    found = sift(records, key, partners).join(linked, "record_id", "left").withColumn("notification_id", F.coalesce("notification_id", "record_id"))
    return found.unionByName(sift(records, key, partners, passing=False).withColumn("notification_id", F.col("record_id")))
