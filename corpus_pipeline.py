"""A training corpus from a table of documents, stage by stage.

Toxic documents go, of near-duplicates one stays, documents that repeat benchmark items
go, the sources are mixed to flatter shares, and what is left is dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.llm.common import stored
from inkwell.llm.decontamination import remove_contaminated
from inkwell.llm.jobs import N_SHARDS, TOXIC_FROM, learnable
from inkwell.llm.mixing import sampling_plan
from inkwell.llm.sharding import assign_shards
from inkwell.llm.simhash import drop_near_duplicates
from inkwell.llm.toxicity import fit_toxicity, toxicity_score
from inkwell.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"), learnable())
    return docs.where(toxicity_score(spark, model)(docs["text"]) < TOXIC_FROM)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sampling_plan(docs).where("sampled").select(*docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return assign_shards(docs, N_SHARDS).drop("unit", "unit_start")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("source_mix", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages, with their ``shard``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
