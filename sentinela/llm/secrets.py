"""Secret scans over every version of every document, with a ledger of what was scanned.

Texts are content-addressed: a version's blob is the SHA-256 of its text, and
however many paths and versions hold the same text, it is scanned once.  The
ledger keeps one row per scanned pair of blob and rule version, with the spans
found.  A later scan reads only pairs the ledger lacks, so a new rule is run over
old texts and old rules only over new texts; findings are then joined back to all
paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.session import checkpoint_root

LEDGER = "blob binary, rule string, spans array<struct<start:bigint,stop:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if their ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: A value assigned to a telling name; an access key id; a long hexadecimal run.
#: A run shorter than the last two patterns ask for can't hold a longer one.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", "AKIA[A-Z0-9]{12,}", 16),
    Rule("hex", "[0-9a-f]{32,}", 32),
)


def spans(text: Column, rule: Rule) -> Column:
    """Where ``rule`` matches in ``text``, leftmost first without overlap, in code points, end exclusive.

    The text between the matches and the matches themselves alternate; adding up
    their lengths gives every position.
    """
    found, values = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)) for g in (0, rule.group))
    long = lambda x: F.length(x).cast("long")
    steps = F.zip_with(
        F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)), F.arrays_zip(found.alias("all"), values.alias("value")),
        lambda gap, x: F.struct(long(gap).alias("gap"), long(x["all"]).alias("size"), long(x["value"]).alias("value")))
    none = F.array().cast("array<struct<start:bigint,stop:bigint>>")

    def walk(s: Column, x: Column) -> Column:
        start = s["at"] + x["gap"]
        return F.struct(
            (start + x["size"]).alias("at"),
            F.when(x["value"] >= rule.least, F.array_append(s["spans"], F.struct(start.alias("start"), (start + x["size"]).alias("stop")))).otherwise(s["spans"]).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(
        steps, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), walk, lambda s: s["spans"])).otherwise(none)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty if nothing was scanned yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_new_blobs(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, most_sent: int = 100_000) -> None:
    """Scan the texts of ``versions`` that a rule version hasn't seen, and add them to ``ledger``.

    The ledger is asked by hash first.  If at most ``most_sent`` texts are new to it,
    their hashes go to where the texts lie, so known texts are hashed but not moved.
    The rows are added in one commit; a scan that fails adds nothing and can be
    run again.  Null texts count as empty.
    """
    checkpoint_root(versions.sparkSession)
    known = read_ledger(versions.sparkSession, ledger).where(F.col("rule").isin([r.key for r in rules])).groupBy("blob").agg(F.collect_set("rule").alias("known"))
    texts = versions.select(_blob(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    every = F.array(*(F.lit(r.key) for r in rules))
    unseen = lambda blobs: blobs.join(known, "blob", "left").withColumn("known", F.coalesce("known", F.array().cast("array<string>"))).where(
        F.size(F.array_except(every, "known")) > 0)
    if not known.isEmpty():
        new = unseen(texts.select("blob").distinct()).select("blob").checkpoint()
        if new.count() <= most_sent:
            texts = texts.join(F.broadcast(new), "blob", "left_semi")
    scans = F.array(*(F.when(~F.array_contains("known", r.key), F.struct(F.lit(r.key).alias("rule"), spans(F.col("text"), r).alias("spans"))) for r in rules))
    unseen(texts.groupBy("blob").agg(F.first("text").alias("text"))).select("blob", F.inline(F.filter(scans, lambda x: x.isNotNull()))).write.mode("append").parquet(ledger)


def find_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and ``findings`` of every row of ``versions``, scanning only what ``ledger`` lacks.

    findings is an array of (start, rank, kind, stop) in order of start, then of
    ``rules``; it is empty for null and clean texts.  Every row of ``versions`` is
    a version of the document that doc_id names (null included), and repeated rows
    stay.
    """
    scan_new_blobs(versions, ledger, rules)
    rank = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.key), F.struct(F.lit(i).alias("rank"), F.lit(r.kind).alias("kind")))))
    hits = (
        read_ledger(versions.sparkSession, ledger).where("size(spans) > 0").where(F.col("rule").isin([r.key for r in rules]))
        .dropDuplicates(["blob", "rule"]).withColumn("of", rank[F.col("rule")]).groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list(F.transform(
            "spans", lambda x: F.struct(x["start"].alias("start"), F.col("of.rank").alias("rank"), F.col("of.kind").alias("kind"), x["stop"].alias("stop")))))).alias("findings"))
    )
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,stop:bigint>>")
    return versions.select("doc_id", _blob(F.col("text")).alias("blob")).join(hits, "blob", "left").select("doc_id", F.coalesce("findings", none).alias("findings"))
