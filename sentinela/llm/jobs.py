"""The corpus operators over a folder of tables, one function for each job.

Every function takes (spark, folder), reads whole tables and returns one row per
document (or vector) with the figures a later step or an audit needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm import (
    boilerplate, bpe, decontamination, embeddings, language, mixing, quality_model, quality_rules, secrets, simhash, token_store, whitening)
from sentinela.llm.text import held_out, table
from sentinela.session import work_dir


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    taken = F.col("size") * F.size("shards")
    return mixing.plan_mix(table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "shards")


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a classifier that never saw the held-out quarter."""
    docs = table(spark, root, "documents").select("doc_id", "text", "n_chars")
    model = quality_model.learn_quality(docs.where(~held_out(F.col("doc_id"))), table(spark, root, "labels"))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids, read them back and report each one's place and checksum."""
    path = work_dir(spark, "tokens")
    token_store.write_tokens(table(spark, root, "documents"), path)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def scan_secrets(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts by kind and all spans.

    ``ledger`` is the folder that remembers scanned texts from run to run; a new one if not given.
    """
    found = secrets.find_secrets(table(spark, root, "documents"), ledger or work_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(r.kind) for r in secrets.RULES), F.sha2(_listed(F.col("findings")), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return language.predict_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def remove_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more sources share, or two if the line is long."""
    return boilerplate.remove_shared_lines(table(spark, root, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def encode_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    coded = bpe.decode_documents(bpe.encode_documents(table(spark, root, "documents")))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding among all others."""
    return embeddings.embedding_duplicates(table(spark, root, "embeddings"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept by rules and by likeness to trusted text.

    Documents labelled good are trusted, but for the held-out quarter.
    """
    docs = table(spark, root, "documents").select("doc_id", "text")
    trusted = table(spark, root, "labels").where((F.col("quality") == 1) & ~held_out(F.col("doc_id")))
    return quality_rules.judge(docs, quality_rules.likeness_table(docs, trusted))


def find_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of their ids."""
    found = decontamination.mark_benchmark_text(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four strongest whitened components of all; deviation is null beyond 64 bits."""
    return whitening.whiten(table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
