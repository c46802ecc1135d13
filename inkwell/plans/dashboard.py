"""Report jobs over the index table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.timefmt import processing_timestamp
from inkwell.operators import reports, search
from inkwell.operators.enrich import user_prompt
from inkwell.operators.model import stand_in_labels
from inkwell.plans.topic import enrich_backfill
from inkwell.session import fresh_dir
from inkwell.sinks.tables import write_table
from inkwell.sources.tables import read_table, table_path


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_docs")


def reliability_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent scores plus Other."""
    return reports.reliability_top5(_index(spark, tables_dir))


def reliability_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of documents per score."""
    return reports.reliability_share(_index(spark, tables_dir))


def count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per category."""
    return reports.count_by_category(_index(spark, tables_dir))


def avg_size_by_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean file size per score."""
    return reports.avg_size_by_reliability(_index(spark, tables_dir))


def avg_reliability_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per category (the flagship report)."""
    return reports.avg_reliability_by_category(_index(spark, tables_dir))


def avg_reliability_by_category_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per category, failed calls left out."""
    return reports.avg_reliability_by_category_valid(_index(spark, tables_dir))


def top3_extension_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score of the three most used extensions."""
    return reports.top3_extension_reliability(_index(spark, tables_dir))


def size_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total MB per category."""
    return reports.size_by_category(_index(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven charts from one scan, as one long table."""
    return reports.dashboard_refresh(_index(spark, tables_dir))


def documents_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and failed enrichments per day."""
    return reports.documents_per_day(_index(spark, tables_dir))


def reliability_top5_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-five chart for very large indexes. Counting each score is one scan with
    map-side sums of a few rows, so the exact counts cost less than estimated ones."""
    return reliability_top5(spark, tables_dir)


def distinct_files_by_category_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct file names per category."""
    return reports.distinct_files_by_category_approx(_index(spark, tables_dir))


def size_quantiles_by_category_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate size percentiles per category."""
    return reports.size_quantiles_by_category_approx(_index(spark, tables_dir))


# Keywords of the stock search: baking, bank transfers and coffee.
STOCK_SEARCH_TERMS = ["forno", "bonifico", "caffè"]
STOCK_QUERIES = ["fattura scadenza", "pasta forno basilico", "Caffè"]


def search_documents(spark: SparkSession, tables_dir: str, terms: list[str] | None = None,
                     filters: dict | None = None) -> DataFrame:
    """Index rows containing any of the given keywords."""
    return reports.search_documents(_index(spark, tables_dir), STOCK_SEARCH_TERMS if terms is None else terms, filters)


def ranked_search(spark: SparkSession, tables_dir: str, queries: list[str] | None = None) -> DataFrame:
    """The ten most relevant index rows for each of many keyword searches."""
    return search.ranked_search(_index(spark, tables_dir), STOCK_QUERIES if queries is None else queries)


def category_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each category's documents apart."""
    return search.category_keywords(_index(spark, tables_dir))


def validate_enrichment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag rows that break the reply contract and write them to their own table."""
    out_dir = out_dir or fresh_dir(spark, "enrichment-problems")
    return write_table(reports.validate_enrichment(_index(spark, tables_dir)), out_dir)


def dedupe_index_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index with rows a replayed batch repeated kept once."""
    return reports.dedupe_replays(_index(spark, tables_dir))


def duplicate_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical texts indexed under different uuids."""
    return reports.duplicate_content_groups(_index(spark, tables_dir))


def summary_length_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: summaries at or over the requested 25-word limit, and mean words."""
    return reports.summary_length_audit(_index(spark, tables_dir))


def repair_failed_enrichments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ask the stand-in model again about rows with failed or unusable labels, and store
    the repaired index as a new version. Good labels and the record fields stay."""
    index = _index(spark, tables_dir)
    flagged = reports.label_problem().isNotNull()
    new = F.when(flagged, stand_in_labels(user_prompt(F.col("file_name"), F.col("content")), F.col("file_name")))
    asked = index.withColumn("_new", new).withColumn(
        "status", F.when(~flagged, "kept").when(F.col("_new").isNull(), "failed").otherwise("repaired"))
    renewed = {c: F.col(f"_new.{c}") for c in ("category", "summary", "reliability")} | {"timestamp": processing_timestamp()}
    repaired = asked.withColumns({c: F.when(F.col("status") == "repaired", value).otherwise(F.col(c))
                                  for c, value in renewed.items()}).drop("_new")
    stored = write_table(repaired, out_dir or fresh_dir(spark, "repaired-index"))
    return stored.select("doc_id", "uuid", "category", "summary", "reliability", "status")


def backfill_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None, runs: int = 2) -> DataFrame:
    """All seven charts over the enriched table that the topic backfill stored. Each run
    replaces the one before for readers, so repeating it changes nothing."""
    out_dir = out_dir or fresh_dir(spark, "backfill-dashboard")
    for _ in range(runs):
        enrich_backfill(spark, tables_dir, out_dir=table_path(out_dir, "index_docs"))
    return dashboard_refresh(spark, out_dir)
