"""How far the word use of sources differs, between sources and from their whole language.

A term's share in a group of documents is smoothed and counted in billionths, so that all
sums are exact. For the distance between two sources the term counts of each source are
the leaves of a segment tree. Trees are built from the leaves up, and equal stretches of
counts, above all stretches of unused terms, become one shared node. Two trees are then
read together from their roots: a pair of nodes that occurs in several places is followed
once, with the number of its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.common import stored
from inkwell.session import ship_package

# Letters are a-z and all bytes from 0x80 on, A-Z are lower-cased, the rest separates.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
BILLION = 1_000_000_000
SMOOTHING = 5
PIECE_BYTES = 1 << 21  # of text that is cut into words at once
HELD_COUNTS = 1 << 20  # rows that a task sums up before it hands them over
SENT_COUNTS = 1 << 16  # rows that are handed over at once
HELD_PAIRS = 1 << 20  # node pairs that are followed at once
COUNTS = "lang string, source string, term string, n long, docs long"
SENT = pa.schema({"lang": pa.string(), "source": pa.string(), "term": pa.string(), "n": pa.int64(), "docs": pa.int64()})


def merged(counts: list[pa.Table]) -> pa.Table:
    """The counts of several tables, summed up by language, source and term."""
    found = pa.concat_tables(counts).unify_dictionaries().group_by(["lang", "source", "term"], use_threads=False)
    return found.aggregate([("n", "sum"), ("docs", "sum")]).rename_columns(SENT.names).combine_chunks()


def piece_counts(texts: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term by language and source in a few texts."""
    text, lang, source = (column.cast(pa.string()).fill_null("") for column in texts.columns)
    spaced = pc.binary_join_element_wise("", text, " ")  # the space in front gives each text an empty term
    letters = pa.py_buffer(spaced.buffers()[2].to_pybytes().translate(LETTERS))
    words = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(spaced), spaced.buffers()[1], letters))
    terms = words.flatten().dictionary_encode()
    doc = np.repeat(np.arange(len(words)), pc.list_value_length(words))
    pairs, n = np.unique(doc * len(terms.dictionary) + terms.indices.to_numpy(), return_counts=True)
    doc, term = np.divmod(pairs, len(terms.dictionary))
    term = pa.DictionaryArray.from_arrays(pa.array(term, pa.int32()), terms.dictionary)
    lang, source = (column.dictionary_encode().take(pa.array(doc)) for column in (lang, source))
    return merged([pa.table({"lang": lang, "source": source, "term": term, "n": n, "docs": np.ones_like(n)})])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed up within the
    task as far as they fit. Each group also gets a row with an empty term."""
    held = []

    def flush() -> Iterator[pa.RecordBatch]:
        counts = merged(held)
        held.clear()
        for start in range(0, len(counts), SENT_COUNTS):
            yield from counts.slice(start, SENT_COUNTS).cast(SENT).to_batches()

    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(0)).fill_null(0))
        starts = np.flatnonzero(np.diff(ends // PIECE_BYTES, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            held.append(piece_counts(batch.slice(start, stop - start)))
            if sum(map(len, held)) > HELD_COUNTS:
                yield from flush()
    if held:
        yield from flush()
    pa.default_memory_pool().release_unused()  # later tasks run in the same process


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, from 1."""
    part, whole = (c.cast("decimal(19,0)") for c in (n + SMOOTHING, total + SMOOTHING * terms))
    return F.call_function("div", F.lit(BILLION).cast("decimal(10,0)") * part, whole) + 1


def shares(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``share`` for arrays: long division by thousands, as the product would not fit."""
    rest, whole = n + SMOOTHING, np.maximum(total + SMOOTHING * terms, 1)
    found = rest // whole
    for _ in range(3):
        rest = rest % whole * 1000
        found = found * 1000 + rest // whole
    return found + 1


class Forest:
    """The segment trees of several groups over the same terms, with shared nodes."""

    def __init__(self, leaves: np.ndarray):
        """``leaves``: a row of counts per group; its length is a power of two, and -1 is no term."""
        self.counts, nodes = np.unique(leaves, return_inverse=True)
        nodes, self.children = nodes.reshape(leaves.shape), []
        while nodes.shape[1] > 1:
            many = nodes.max() + 1
            pairs, below = np.unique(nodes[:, ::2] * many + nodes[:, 1::2], return_inverse=True)
            self.children.append((pairs // many, pairs % many))
            nodes = below.reshape(len(leaves), -1)
        self.roots = nodes[:, 0]

    def leaf_pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For pairs of groups ``left, right``: which pair, its two counts, and the number of
        terms that have them."""
        pair, a, b, times = np.arange(len(left)), self.roots[left], self.roots[right], np.ones(len(left), np.int64)
        for first, second in reversed(self.children):
            a, b = np.concatenate([first[a], second[a]]), np.concatenate([first[b], second[b]])
            pair, times = np.tile(pair, 2), np.tile(times, 2)
            order = np.lexsort((b, a, pair))
            pair, a, b = pair[order], a[order], b[order]
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(pair) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)]))
            pair, a, b, times = pair[starts], a[starts], b[starts], np.add.reduceat(times[order], starts)
        return pair, self.counts[a], self.counts[b], times


def distances(groups: pd.DataFrame) -> pd.DataFrame:
    """The part of the distance of all pairs of sources that one block of terms makes."""
    size = int(groups["size"].iloc[0])
    leaves = np.full((len(groups), 1 << max(size - 1, 0).bit_length()), -1, np.int64)
    leaves[:, :size] = 0
    for row, counts in enumerate(groups["counts"]):
        if counts is not None and len(counts):
            slots, values = np.array([(c["slot"], c["n"]) for c in counts], np.int64).T
            leaves[row, slots] = values
    forest, total, terms = Forest(leaves), groups["total"].to_numpy(), int(groups["terms"].iloc[0])
    names, lefts = groups["source"].to_numpy(), np.arange(len(groups))
    found = []
    step = max(1, HELD_PAIRS // leaves.shape[1])
    for left in lefts:
        for start in range(left + 1, len(groups), step):
            right = lefts[start:start + step]
            pair, a, b, times = forest.leaf_pairs(np.full(len(right), left), right)
            price = np.abs(shares(a, total[left], terms) - shares(b, total[right][pair], terms)) * times * (a >= 0)
            value = np.zeros(len(right), np.int64)
            np.add.at(value, pair, price)
            found.append(pd.DataFrame({"source": names[left], "item": names[right], "value": value}))
    found = pd.concat(found) if found else pd.DataFrame({"source": [], "item": [], "value": []})
    return found.assign(lang=groups["lang"].iloc[0])[["lang", "source", "item", "value"]]


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50, cells: int = 1 << 21) -> DataFrame:
    """Audit of the sources of each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` has the distance to every other source of the language, the farthest
    first: the sum over all terms of the difference of their shares. Part ``term`` has the
    ``top_terms`` terms that a source uses more than its language does. Terms in fewer than
    ``min_docs`` documents of a language don't count. Ties go by item.

    A NULL text, ``lang`` or ``source`` counts as an empty one; repeated rows are documents
    of their own; a source without words keeps its distances; an empty table gives no rows.
    Texts of any length are read whole, in one pass; other columns are ignored. ``cells``
    bounds the counts (terms times sources) that one task holds."""
    spark = docs.sparkSession
    ship_package(spark)
    # Each term is brought to one place, where rare terms are dropped before anything is written.
    counts = docs.select("text", "lang", "source").mapInArrow(count_terms, COUNTS).repartition("lang", "term")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_lang = Window.partitionBy("term", "lang")
    counts = counts.withColumns({"all": F.sum("n").over(in_lang), "docs": F.sum("docs").over(in_lang)})
    counts = stored(spark, counts.where((F.col("docs") >= min_docs) | (F.col("term") == "")).drop("docs"), "term-counts")

    terms = stored(spark, counts.where("term <> ''").select("lang", "term", "all").distinct(), "terms")
    sizes = counts.where("term = ''").groupBy("lang").agg(F.count("*").alias("sources")).join(
        terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total")), "lang", "left").fillna(0)
    blocks = F.greatest(F.ceil(F.col("terms") * F.col("sources") / cells), F.lit(1))
    sizes = stored(spark, sizes.withColumn("blocks", blocks), "languages")

    # Often used terms come first in a block, so unused ones lie together and share nodes.
    block = F.pmod(F.xxhash64("term"), "blocks").alias("block")
    slots = terms.join(sizes, "lang").select("lang", "term", "all", "terms", "lang_total", block).withColumn(
        "slot", F.row_number().over(Window.partitionBy("lang", "block").orderBy(F.desc("all"), "term")) - 1)
    used = stored(spark, counts.drop("all").join(slots, ["lang", "term"]), "used-terms")
    block_sizes = used.groupBy("lang", "block").agg((F.max("slot") + 1).alias("size"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(spark, counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").fillna(0, ["total"]), "sources")

    per_block = used.groupBy("lang", "block", "source").agg(F.collect_list(F.struct("slot", "n")).alias("counts"))
    rows = (groups.join(sizes, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .join(per_block, ["lang", "block", "source"], "left").join(block_sizes, ["lang", "block"], "left").fillna(0, ["size"]))
    parts = rows.select("lang", "block", "source", "total", "terms", "size", "counts").groupBy("lang", "block").applyInPandas(
        distances, "lang string, source string, item string, value long")
    pairs = stored(spark, parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "source-pairs")
    pairs = pairs.union(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    more = share(F.col("n"), F.col("total"), F.col("terms")) - share(F.col("all"), F.col("lang_total"), F.col("terms"))
    marked = used.where("n > 0").join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), more.alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank")) for part, df in (("pair", pairs), ("term", marked))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))
