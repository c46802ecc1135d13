"""Ranked keyword search over the document index (BM25)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import text_tokens
from inkwell.session import fresh_dir
from inkwell.sinks.tables import write_table


def _weight(saturation: float, length_share: float) -> Column:
    """Weight of one token in one row: rare tokens count more, repeats ever less, and
    long rows are marked down."""
    rarity = F.log(1 + (F.col("n_rows") - F.col("n_holding") + 0.5) / (F.col("n_holding") + 0.5))
    length = 1 - length_share + length_share * F.col("n_tokens") / F.col("mean_tokens")
    return rarity * (saturation + 1) * F.col("times") / (F.col("times") + saturation * length)


def ranked_search(index: DataFrame, queries: list[str], k: int = 10, saturation: float = 1.2,
                  length_share: float = 0.75) -> DataFrame:
    """The ``k`` most relevant rows of each query, as (query, rank, doc_id, score).

    All queries share one pass over the texts, which stores how often each row holds
    each searched token. Tokens are those of ``search_documents``. Ties go to the smaller
    doc_id; every index row is a document, also if it repeats another. Queries without
    a match, or without tokens, have no rows.
    """
    spark = index.sparkSession
    # As large as the list of queries, whatever the size of the index.
    searched = (spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
                .select("query", F.explode(F.array_distinct(text_tokens(F.col("query")))).alias("token")))
    words = F.array_sort(F.collect_set("token"))
    vocabulary = searched.agg(words.alias("searched"))
    tokens = F.coalesce(text_tokens(F.col("content")), F.array().cast("array<string>"))
    counted = (index.select("doc_id", tokens.alias("tokens")).join(F.broadcast(vocabulary))
               .select("doc_id", F.monotonically_increasing_id().alias("row"), F.size("tokens").alias("n_tokens"),
                       F.filter("tokens", lambda t: F.array_contains("searched", t)).alias("found")))
    counted = write_table(counted, fresh_dir(spark, "searched-tokens"))
    totals = counted.agg(F.count("*").alias("n_rows"), F.avg("n_tokens").alias("mean_tokens"))
    held = (counted.select("row", "doc_id", "n_tokens", F.explode("found").alias("token"))
            .groupBy("row", "doc_id", "n_tokens", "token").agg(F.count("*").alias("times")))
    holding = held.groupBy("token").agg(F.count("*").alias("n_holding"))
    terms = searched.join(holding, "token").join(F.broadcast(totals))
    scored = (held.join(F.broadcast(terms), "token").groupBy("query", "row", "doc_id")
              .agg(F.round(F.sum(_weight(saturation, length_share)), 9).alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id", "row")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", "rank", "doc_id", "score"))


def category_keywords(index: DataFrame, k: int = 10, min_docs: int = 3) -> DataFrame:
    """The ``k`` words that set each category's documents apart from all, as (category, rank,
    token, n_docs, score).

    With p the share of the category's rows that hold a word and q the share of all rows,
    the score is (p - q) * p / q: it grows with how common and how particular the word is.
    Words in fewer than ``min_docs`` rows of the category, or no more common there than
    elsewhere, are left out. Rows without a category count in q alone. Texts are read once; only
    counts per category and word are shuffled, and each category's best are picked before
    they meet in one task.
    """
    per_category = index.groupBy("category").agg(F.count("*").alias("n_rows"))
    n_all = index.agg(F.count("*").alias("n_all"))
    held = (index.select("category", F.explode(F.array_distinct(text_tokens(F.col("content")))).alias("token"))
            .groupBy("category", "token").agg(F.count("*").alias("n_docs"))
            .withColumn("n_holding", F.sum("n_docs").over(Window.partitionBy("token"))))
    p, q = F.col("n_docs") / F.col("n_rows"), F.col("n_holding") / F.col("n_all")
    scored = (held.where(F.col("category").isNotNull() & (F.col("n_docs") >= min_docs))
              .join(per_category, "category").join(F.broadcast(n_all))
              .withColumn("score", F.round((p - q) * p / q, 9)).where(F.col("score") > 0))
    best = Window.partitionBy("category").orderBy(F.desc("score"), "token")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("category", "rank", "token", "n_docs", "score"))
