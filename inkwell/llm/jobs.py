"""The operators applied to whole tables. Each job takes a session and a folder of
Parquet tables (``documents``, ``pages``, ``benchmark``, ``labels``, ``conversations``,
``embeddings``)."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.chat_repair import repair_conversations
from inkwell.llm.common import stored
from inkwell.llm.decontamination import find_hits
from inkwell.llm.divergence import source_divergence
from inkwell.llm.line_quality import clean_lines
from inkwell.llm.mixing import sampling_plan
from inkwell.llm.neighbours import nearest_neighbours
from inkwell.llm.pseudonyms import pseudonymize
from inkwell.llm.sharding import assign_shards, document_bytes
from inkwell.llm.simhash import near_duplicates
from inkwell.llm.site_lines import drop_site_lines, html_lines
from inkwell.llm.toxicity import fit_toxicity, toxicity_score
from inkwell.llm.url_rules import judge_urls, url_host
from inkwell.sources.tables import read_table

N_SHARDS = 40
TOXIC_FROM = 0.7
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def mixing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its cell, sampling probability and whether the mix takes it."""
    docs = read_table(spark, tables_dir, "documents")
    return (sampling_plan(docs).select("doc_id", "source", "lang", "topic", "tokens", "probability", "sampled"))


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its shard of near equal bytes and its slot there."""
    docs = read_table(spark, tables_dir, "documents")
    size = document_bytes(F.col("text"))
    placed = assign_shards(docs, N_SHARDS).select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard", "unit", "unit_start")
    return placed.selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' as law", "shard",
        "unit_start + row_number() over (partition by unit order by doc_id, text_crc32, size) - 1 as slot",
        "cast(null as int) as grown_shard")


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with personal values replaced by pseudonyms.

    The key comes from the setting ``inkwell.pseudonym.key``. Without it the run makes
    one and forgets it, so its pseudonyms link within this result alone."""
    key = spark.conf.get("inkwell.pseudonym.key", None) or secrets.token_hex(16)
    return pseudonymize(read_table(spark, tables_dir, "documents"), key)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: the url's host and path, the rule that holds and its verdict."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).drop("url")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the measures of its text and whether it is kept after line cleaning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return clean_lines(docs, with_text=False).select("doc_id", "quality.*")


def repaired_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversations, repaired and rendered."""
    return repair_conversations(read_table(spark, tables_dir, "conversations"))


def learnable(id_col: str = "doc_id") -> Column:
    """Rows whose labels may be learnt from; the others are held out to test on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 != 1, F.lit(True))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the toxicity of its whole text, and whether that is 0.7 or more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), learnable())
    scored = docs.select("doc_id", (~learnable()).alias("held_out"), toxicity_score(spark, model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words that repeat benchmark items, and which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = find_hits(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", "hits.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.size("spans") > 0).alias("contaminated"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id it is linked to."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def site_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text lines of each page without those that its site repeats."""
    pages = read_table(spark, tables_dir, "pages")
    # Stripping the markup costs far more than the rest, so it is done once.
    plain = stored(spark, pages.select("page_id", "url", html_lines(F.col("html")).alias("text")), "page-text")
    return drop_site_lines(plain, url_host(F.col("url")), F.col("text"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source of a language: its distance to the others and the terms it overuses."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
