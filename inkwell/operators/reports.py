"""Dashboard reports over the index of enriched documents.

Every chart is a grouped aggregate with map-side partial aggregation. Top-k
charts rank the grouped rows with a distributed ``orderBy().limit()`` and add
an 'Other' bucket computed as the total minus the kept counts, so no step
gathers all groups in one task. Grouping keys are compared exactly: case,
white space and leftover reply text all make distinct categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import matched_tokens
from inkwell.functions.timefmt import parse_processing_timestamp, utc_day
from inkwell.schemas import CATEGORIES, ERROR_CATEGORY, ERROR_RELIABILITY, ERROR_SUMMARY
from inkwell.session import shared_dir


def is_error_row() -> Column:
    """The labels a failed model call leaves: 'error', 'error', -1."""
    return ((F.col("category") == ERROR_CATEGORY) & (F.col("summary") == ERROR_SUMMARY)
            & (F.col("reliability") == ERROR_RELIABILITY))


def _not_error() -> Column:
    return ~F.coalesce(is_error_row(), F.lit(False))


def without_errors(index: DataFrame, exclude_errors: bool = True) -> DataFrame:
    """The index without failed-call rows, whose -1 score drags means down."""
    return index.where(_not_error()) if exclude_errors else index


def top_terms(grouped: DataFrame, bucket: Column, count_col: str, k: int,
              other_label: str | None = None) -> DataFrame:
    """Rank grouped rows by ``count_col`` descending, ties by ``bucket`` text
    ascending; keep the first ``k`` with position 1..k. With ``other_label``,
    one more row at position k+1 holds the total of the rest, when any remain."""
    keyed = grouped.withColumn("bucket", bucket)
    top = keyed.orderBy(F.desc(count_col), F.asc("bucket")).limit(k)
    ranked = top.withColumn("position", F.row_number().over(
        _single_window(count_col)).cast("int"))
    if other_label is None:
        return ranked
    rest = (keyed.join(top.select("bucket"), "bucket", "left_anti")
            .agg(F.sum(count_col).cast("long").alias(count_col), F.count(F.lit(1)).alias("_groups"))
            .where(F.col("_groups") > 0)
            .select(F.lit(other_label).alias("bucket"), F.lit(k + 1).alias("position"), count_col))
    return ranked.select("bucket", "position", count_col).unionByName(rest)


def _single_window(count_col: str):
    # Only the k kept rows reach this window.
    return Window.orderBy(F.desc(count_col), F.asc("bucket"))


def reliability_top5(index: DataFrame, k: int = 5, exclude_errors: bool = False) -> DataFrame:
    """The k most frequent scores with their document counts, plus 'Other'."""
    index = without_errors(index, exclude_errors)
    grouped = (index.where(F.col("reliability").isNotNull())
               .groupBy("reliability").agg(F.count(F.lit(1)).alias("n_docs")))
    return top_terms(grouped, F.col("reliability").cast("string"), "n_docs", k, "Other"
                     ).select("position", "bucket", "n_docs")


def reliability_share(index: DataFrame, exclude_errors: bool = False) -> DataFrame:
    """Percentage of documents at each non-NULL score; the values sum to 100."""
    index = without_errors(index, exclude_errors)
    grouped = (index.where(F.col("reliability").isNotNull())
               .groupBy("reliability").agg(F.count(F.lit(1)).alias("n")))
    total = grouped.select(F.sum("n")).scalar()
    return grouped.select("reliability", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def count_by_category(index: DataFrame, exclude_errors: bool = False) -> DataFrame:
    index = without_errors(index, exclude_errors)
    return (index.where(F.col("category").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("n_docs")))


def avg_size_by_reliability(index: DataFrame, exclude_errors: bool = False) -> DataFrame:
    index = without_errors(index, exclude_errors)
    return (index.where(F.col("reliability").isNotNull())
            .groupBy("reliability").agg(F.avg(F.col("file_size_mb").cast("double")).alias("avg_size_mb")))


def avg_reliability_by_category(index: DataFrame, exclude_errors: bool = False) -> DataFrame:
    index = without_errors(index, exclude_errors)
    return (index.where(F.col("category").isNotNull())
            .groupBy("category").agg(F.avg(F.col("reliability").cast("double")).alias("avg_reliability")))


def avg_reliability_by_category_valid(index: DataFrame) -> DataFrame:
    """Mean score per category with failed-call rows left out first."""
    return (index.where(F.col("category").isNotNull() & _not_error())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.avg(F.col("reliability").cast("double")).alias("avg_reliability")))


def top3_extension_reliability(index: DataFrame, k: int = 3, exclude_errors: bool = False) -> DataFrame:
    """Mean score of the k most used extensions ('.pdf' and '.PDF' differ)."""
    index = without_errors(index, exclude_errors)
    grouped = (index.where(F.col("file_extension").isNotNull())
               .groupBy("file_extension")
               .agg(F.count(F.lit(1)).alias("n_docs"),
                    F.avg(F.col("reliability").cast("double")).alias("avg_reliability")))
    return (top_terms(grouped, F.col("file_extension"), "n_docs", k)
            .select(F.col("position").alias("rank"), "file_extension", "n_docs", "avg_reliability"))


def size_by_category(index: DataFrame, exclude_errors: bool = False) -> DataFrame:
    index = without_errors(index, exclude_errors)
    return (index.where(F.col("category").isNotNull())
            .groupBy("category").agg(F.sum(F.col("file_size_mb").cast("double")).alias("total_size_mb")))


def chart_base(index: DataFrame) -> DataFrame:
    """One pass over the index: counts and sums per (category, reliability,
    file_extension). Every dashboard chart can be derived from these rows."""
    size = F.col("file_size_mb").cast("double")
    return (index.groupBy("category", "reliability", "file_extension")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(size).alias("size_sum"), F.count(size).alias("size_n"),
                 F.sum(F.col("reliability").cast("double")).alias("rel_sum"),
                 F.count("reliability").alias("rel_n")))


def dashboard_refresh(index: DataFrame, exclude_errors: bool = False) -> DataFrame:
    """All seven charts as one long table (chart, bucket, position, n_docs, value).

    The index is scanned once into :func:`chart_base`, whose compact rows are
    checkpointed to the shared checkpoint folder (lineage cut, safe against lost
    executors); each chart re-aggregates those rows.
    """
    index = without_errors(index, exclude_errors)
    shared_dir(index.sparkSession)
    return charts_from_base(chart_base(index).checkpoint(eager=True))


def charts_from_base(base: DataFrame) -> DataFrame:
    """The seven charts from stored rows of :func:`chart_base`."""
    null_int, null_long, null_double = (F.lit(None).cast(t) for t in ("int", "long", "double"))

    def ratio(num: str, den: str) -> Column:
        return F.when(F.sum(den) > 0, F.sum(num) / F.sum(den))

    by_rel = (base.where(F.col("reliability").isNotNull()).groupBy("reliability")
              .agg(F.sum("n").alias("n_docs"), ratio("size_sum", "size_n").alias("avg_size_mb")))
    by_cat = (base.where(F.col("category").isNotNull()).groupBy("category")
              .agg(F.sum("n").alias("n_docs"), ratio("rel_sum", "rel_n").alias("avg_reliability"),
                   F.when(F.sum("size_n") > 0, F.sum("size_sum")).alias("total_size_mb")))
    by_ext = (base.where(F.col("file_extension").isNotNull()).groupBy("file_extension")
              .agg(F.sum("n").alias("n_docs"), ratio("rel_sum", "rel_n").alias("avg_reliability")))
    total = by_rel.select(F.sum("n_docs")).scalar()

    top5 = top_terms(by_rel.select("reliability", "n_docs"), F.col("reliability").cast("string"),
                     "n_docs", 5, "Other")
    top3 = top_terms(by_ext, F.col("file_extension"), "n_docs", 3)
    rel_text = F.col("reliability").cast("string")
    parts = [
        top5.select(F.lit("reliability_top5").alias("chart"), "bucket", "position",
                    F.col("n_docs").cast("long").alias("n_docs"), null_double.alias("value")),
        by_rel.select(F.lit("reliability_share").alias("chart"), rel_text.alias("bucket"),
                      null_int.alias("position"), null_long.alias("n_docs"),
                      (F.lit(100.0) * F.col("n_docs") / total).alias("value")),
        by_cat.select(F.lit("count_by_category").alias("chart"), F.col("category").alias("bucket"),
                      null_int.alias("position"), F.col("n_docs").cast("long").alias("n_docs"),
                      null_double.alias("value")),
        by_rel.select(F.lit("avg_size_by_reliability").alias("chart"), rel_text.alias("bucket"),
                      null_int.alias("position"), null_long.alias("n_docs"),
                      F.col("avg_size_mb").alias("value")),
        by_cat.select(F.lit("avg_reliability_by_category").alias("chart"), F.col("category").alias("bucket"),
                      null_int.alias("position"), null_long.alias("n_docs"),
                      F.col("avg_reliability").alias("value")),
        top3.select(F.lit("top3_extension_reliability").alias("chart"), "bucket", "position",
                    F.col("n_docs").cast("long").alias("n_docs"), F.col("avg_reliability").alias("value")),
        by_cat.select(F.lit("size_by_category").alias("chart"), F.col("category").alias("bucket"),
                      null_int.alias("position"), null_long.alias("n_docs"),
                      F.col("total_size_mb").alias("value")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def documents_per_day(index: DataFrame) -> DataFrame:
    """Documents and failed enrichments per UTC processing day."""
    stamped = index.withColumn("_ts", parse_processing_timestamp(F.col("timestamp")))
    return (stamped.where(F.col("_ts").isNotNull())
            .groupBy(utc_day(F.col("_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.sum(F.coalesce(is_error_row(), F.lit(False)).cast("int")).cast("long").alias("n_errors")))


def distinct_files_by_category_approx(index: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct file names per category."""
    return (index.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.approx_count_distinct("file_name", rsd).alias("n_files")))


def size_quantiles_by_category_approx(index: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile size per category; the rank
    error is at most n / accuracy."""
    q = F.percentile_approx(F.col("file_size_mb").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (index.where(F.col("category").isNotNull() & F.col("file_size_mb").isNotNull())
            .groupBy("category").agg(q.alias("_q"))
            .select("category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def search_documents(index: DataFrame, terms: list[str], filters: dict | None = None) -> DataFrame:
    """Index rows whose content has at least one of ``terms`` as a whole token
    (case-insensitive, accents significant), with the number of distinct terms
    matched. ``filters`` maps column names to exact values. No ranking."""
    rows = index
    for column, value in (filters or {}).items():
        rows = rows.where(F.col(column) == value)
    matched = F.coalesce(F.size(matched_tokens(F.lower(F.col("content")), terms)), F.lit(0))
    return (rows.withColumn("matched_terms", matched.cast("int"))
            .where(F.col("matched_terms") > 0)
            .select("doc_id", "uuid", "file_name", "category", "reliability", "matched_terms"))


def label_problem() -> Column:
    """The first way in which a row's labels break the reply contract, NULL if none:
    'error' (failed call), 'category' (not one of the seven), 'score' (NULL or
    outside 1-10)."""
    return (F.when(F.coalesce(is_error_row(), F.lit(False)), "error")
               .when(~F.coalesce(F.col("category").isin(*CATEGORIES), F.lit(False)), "category")
               .when(F.col("reliability").isNull() | ~F.col("reliability").between(1, 10), "score"))


def validate_enrichment(index: DataFrame) -> DataFrame:
    """Rows whose labels break the reply contract, with the first problem."""
    return (index.withColumn("problem", label_problem()).where(F.col("problem").isNotNull())
            .select("doc_id", "uuid", "problem"))


def dedupe_replays(index: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column but doc_id (NULL equals
    NULL): the member with the smallest doc_id."""
    others = [c for c in index.columns if c != "doc_id"]
    return (index.groupBy(*others).agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id", *others))


def duplicate_content_groups(index: DataFrame) -> DataFrame:
    """Texts indexed under at least two distinct uuids.

    Rows are grouped by the SHA-256 of the content, computed map-side, so only
    the 64-character digest is shuffled, never the text.
    """
    hashed = index.select(F.sha2(F.col("content"), 256).alias("content_sha256"), "uuid", "file_name")
    return (hashed.where(F.col("content_sha256").isNotNull())
            .groupBy("content_sha256")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("uuid").alias("n_uuids"),
                 F.count_distinct("file_name").alias("n_file_names"))
            .where(F.col("n_uuids") >= 2))


# The summary length the model is asked to stay under, in words.
SUMMARY_MAX_WORDS = 25


def summary_length_audit(index: DataFrame, max_words: int = SUMMARY_MAX_WORDS) -> DataFrame:
    """Per category: documents with a summary, summaries of ``max_words`` words or
    more (the prompt asks for fewer), and the mean word count. A word is a
    maximal run of non-white-space characters; failed-call rows are left out."""
    words = F.size(F.filter(F.split(F.col("summary"), r"(?U)\s+"), lambda w: w != ""))
    rows = index.where(F.col("category").isNotNull() & F.col("summary").isNotNull() & _not_error())
    return (rows.withColumn("_words", words).groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.sum((F.col("_words") >= max_words).cast("long")).alias("n_too_long"),
                 F.avg(F.col("_words").cast("double")).alias("avg_words")))
