"""Source mixing: rake token weights to target marginals, then sample documents.

Documents fall into cells of source, language and topic. Iterative proportional
fitting scales the cells' token weights to the targets of one marginal after the
other until all three hold. A cell's weight over its tokens is the probability with
which its documents are sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.common import broadcast_if_small, row_hash, stored

MARGINALS = ("source", "lang", "topic")
# Exponents that flatten the observed token shares: 1 keeps them, 0 makes them equal.
FLATTEN = {"source": 0.5, "lang": 0.7, "topic": 0.7}


def token_count(text: Column) -> Column:
    """Tokens of a text, estimated as one per four bytes, one at least."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("double")


def text_form(text: Column) -> Column:
    """A topic for tables without one: the form of the text (``symbols``, ``listing``,
    ``brief``, ``article`` or ``long``)."""
    size = F.coalesce(F.length(text), F.lit(0))
    marks = size - F.length(F.translate(text, "#*$%&<>{}=", ""))
    bars = size - F.length(F.translate(text, "|", ""))
    return (F.when(marks * 20 > size, "symbols").when(bars * 50 > size, "listing")
            .when(size < 500, "brief").when(size < 5000, "article").otherwise("long"))


def _category(column: Column) -> Column:
    """A category that can be joined on: NULL is one of its own."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def _with_targets(cells: DataFrame, budget: float, shares: dict[str, dict[str, float]]) -> DataFrame:
    """Adds ``to_<marginal>``: the tokens that each cell's category should have."""
    def part(name: str, tokens: Column) -> Column:
        if name not in shares:
            return F.pow(tokens, F.lit(FLATTEN[name]))
        given = F.create_map(*[F.lit(x) for k, v in shares[name].items() for x in (f"={k}", float(v))])
        return F.coalesce(F.element_at(given, F.col(name)), F.lit(0.0))

    targets = {}
    for name in MARGINALS:
        totals = cells.groupBy(name).agg(F.sum("tokens").alias("tokens"))
        whole = totals.agg(F.sum(part(name, F.col("tokens")))).first()[0] or 1.0
        targets[f"to_{name}"] = part(name, F.sum("tokens").over(Window.partitionBy(name))) / whole * budget
    return cells.withColumns(targets)


def calibrate(cells: DataFrame, tolerance: float = 0.002, sweeps_a_job: int = 4) -> DataFrame:
    """Rake ``weight`` of the cells to their ``to_`` columns, one marginal after the other.

    No cell gets more weight than it has tokens, since documents are not repeated; the
    rest of a category makes up for it where it can. The sweeps end when one moves the
    weights by less than ``tolerance`` of their sum. A window holds the cells of a category,
    never its documents.
    """
    while True:
        for _ in range(sweeps_a_job):
            cells = cells.withColumn("before", F.col("weight"))
            for name in MARGINALS:
                held = F.sum("weight").over(Window.partitionBy(name))
                scaled = F.when(held > 0, F.col("weight") * F.col(f"to_{name}") / held).otherwise(0.0)
                cells = cells.withColumn("weight", F.least("tokens", scaled))
        cells = stored(cells.sparkSession, cells, "raked-cells")
        moved, total = cells.agg(F.sum(F.abs(F.col("weight") - F.col("before"))), F.sum("weight")).first()
        if not total or moved <= tolerance * total:
            return cells


def sampling_plan(docs: DataFrame, text_col: str = "text", source_col: str = "source", lang_col: str = "lang",
                  topic: Column | None = None, keep_share: float = 0.7,
                  shares: dict[str, dict[str, float]] | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with ``tokens``, ``topic``, ``probability`` and ``sampled``; input columns of
    these names are replaced (an input column ``topic`` can be passed as ``topic``).

    The targets of a marginal are the observed token shares, flattened, or those in
    ``shares``, where categories that are not named get none. ``keep_share`` of all tokens
    is the size of the sample. NULL is a category of its own. The choice depends on a
    hash of all columns, so it repeats, and repeated rows share it.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("tokens", "topic", "probability", "sampled")]
    topic = text_form(F.col(text_col)) if topic is None else topic
    keys = {"source": F.col(source_col), "lang": F.col(lang_col), "topic": F.col("_topic")}
    marked = docs.select(F.struct(*columns).alias("row"), "*").withColumn("_topic", topic)
    marked = marked.select("row", F.xxhash64(F.lit(seed), row_hash(docs)).alias("draw"), F.col("_topic").alias("topic_name"), token_count(F.col(text_col)).alias("size"),
                           *[_category(column).alias(name) for name, column in keys.items()])
    cells = marked.groupBy(*MARGINALS).agg(F.sum("size").alias("tokens"))
    cells = stored(spark, cells.withColumn("weight", F.col("tokens")), "token-cells")
    budget = keep_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    cells = calibrate(stored(spark, _with_targets(cells, budget, shares or {}), "target-cells"))
    odds = cells.select(*MARGINALS, (F.col("weight") / F.col("tokens")).alias("probability"))
    chance = F.pmod("draw", F.lit(1 << 52)) / float(1 << 52)
    return (marked.join(broadcast_if_small(odds), list(MARGINALS))
            .select("row.*", F.col("size").alias("tokens"), F.col("topic_name").alias("topic"), "probability",
                    (chance < F.col("probability")).alias("sampled")))
