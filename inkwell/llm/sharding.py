"""Shards of equal bytes, tokens and rows, by vector bin packing.

Documents with equal texts form a group, which stays together. Groups are placed
largest first, each on the shard where the dot product of its size with the residual
capacity is highest. Groups far smaller than a shard are placed in bundles, so the
number of placements depends on the number of shards and not on that of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm.mixing import token_count

SIZES = ("bytes", "tokens", "rows")
# A unit is a bundle of small groups or a piece of a large one; each shard gets
# about this many.
UNITS_PER_SHARD = 256


def pack(sizes: np.ndarray, groups: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each unit. Units of one group share a shard, unless the group is
    larger than half of one; ``sizes`` has a row of bytes, tokens and rows per unit."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * n_shards
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(groups[order]) != 0]))
    items = []
    for members in np.split(order, starts[1:]):
        whole = share[members].sum(axis=0)
        items += [(whole, members)] if whole.max() <= 0.5 else [(share[m], [m]) for m in members]
    items.sort(key=lambda item: -item[0].max())
    residual = np.ones((n_shards, share.shape[1]))
    placed = np.zeros(len(sizes), np.int64)
    for size, members in items:
        shard = int((residual @ size).argmax())
        residual[shard] -= size
        placed[members] = shard
    return placed


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus 16 for its record; NULL has no text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def assign_shards(docs: DataFrame, n_shards: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``n_shards - 1``), ``unit`` and ``unit_start``; input columns of
    these names are replaced.

    ``unit`` is a small set of rows of one shard, and ``unit_start`` the number of rows of
    the shard's units before it, so rows can be numbered within a shard unit by unit.
    NULL texts are one group with the empty text. A group larger than half a shard is
    dealt over several by the id.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "unit", "unit_start")
    group = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    measures = docs.select(group.alias("group"), F.col(id_col).alias("id"), document_bytes(F.col(text_col)).alias("bytes"),
                           token_count(F.col(text_col)).alias("tokens"), F.lit(1).alias("rows"))
    sums = [F.sum(c).cast("double").alias(c) for c in SIZES]
    totals = measures.agg(*sums).first()
    units = n_shards * UNITS_PER_SHARD
    pieces = F.greatest(*[F.ceil(F.col(c) * units / max(totals[c] or 0, 1)) for c in SIZES])
    # At most three times as many groups as units can reach a unit's size.
    large = measures.groupBy("group").agg(*sums).select("group", pieces.alias("pieces")).where("pieces > 1")
    large = spark.createDataFrame(large.collect(), "group long, pieces long")

    def located(rows: DataFrame, group_col: Column, id_column: Column) -> DataFrame:
        joined = rows.withColumn("_group", group_col).join(F.broadcast(large.withColumnsRenamed(
            {"group": "_group", "pieces": "_pieces"})), "_group", "left")
        piece = F.pmod(F.xxhash64(F.lit(5), id_column), F.col("_pieces"))
        return (joined.withColumn("unit", F.when(F.col("_pieces").isNull(), F.pmod("_group", F.lit(units)))
                                  .otherwise(F.xxhash64("_group", piece)))
                .withColumn("_owner", F.when(F.col("_pieces").isNull(), F.col("unit")).otherwise(F.col("_group"))))

    found = (located(measures, F.col("group"), F.col("id")).groupBy("unit").agg(F.first("_owner").alias("owner"), *sums)
             .orderBy("unit").toPandas())
    found["shard"] = pack(found[list(SIZES)].to_numpy(), found["owner"].to_numpy(), n_shards)
    found["unit_start"] = (found.groupby("shard")["rows"].cumsum() - found["rows"]).astype("int64")
    placed = spark.createDataFrame(found[["unit", "shard", "unit_start"]].values.tolist(),
                                   "unit long, shard int, unit_start long")
    return (located(docs, group, F.col(id_col)).join(F.broadcast(placed), "unit")
            .select(*docs.columns, "shard", "unit", "unit_start"))
