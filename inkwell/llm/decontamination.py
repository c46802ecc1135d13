"""Benchmark decontamination: training text that repeats test items.

The n-grams of the test items are a broadcast hash set. Every window of a document
is looked up by hash, and each hit is verified word by word.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import stored, text_function
from inkwell.session import ship_package

# Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
WORDS_ONLY = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))
FACTOR = 0x9E3779B97F4A7C15
HITS = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORDS_ONLY).split()


class WindowIndex:
    """The windows of a set of test items: ``window`` consecutive words, or the whole
    item where it has fewer. Items without words have none.

    All items' word numbers lie in one array. A table holds the hash and the place of each
    window, sorted by hash, so a window takes about twenty bytes."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = 10):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [item_id for item_id, _ in items]
        numbers = [np.fromiter((self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)), np.uint32)
                   for _, text in items]
        sizes = np.array([len(n) for n in numbers], np.int64)
        self.words = np.concatenate([*numbers, np.zeros(0, np.uint32)])
        self.ends = np.cumsum(sizes)
        left = np.repeat(self.ends, sizes) - np.arange(len(self.words))  # words from here to the item's end
        lengths = np.repeat(np.minimum(sizes, window), sizes)
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in np.unique(lengths).tolist():
            places = np.flatnonzero((lengths == length) & (left >= length)).astype(np.uint32)
            codes = self.hashes(self.words, length)[places]
            order = np.argsort(codes, kind="stable")
            self.tables[length] = codes[order], places[order]

    def owners(self, places: np.ndarray) -> list[str | None]:
        return [self.names[n] for n in np.unique(np.searchsorted(self.ends, places, "right"))]

    @staticmethod
    def hashes(ids: np.ndarray, length: int) -> np.ndarray:
        """Polynomial hash (modulo 2**64) of every window of ``length`` word numbers."""
        count = len(ids) - length + 1
        total = np.zeros(max(count, 0), np.uint64)
        for k in range(length if count > 0 else 0):
            total = total * np.uint64(FACTOR) + ids[k:k + count].astype(np.uint64)
        return total

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set]:
        """Word count, spans of hit words (first, last; merged) and the items found."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, [0] * len(words)), np.uint64, len(words))
        hit, items = np.zeros(len(words) + 1, np.int64), set()
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        for length, (codes, places) in self.tables.items():
            # Only windows made of test words alone can occur.
            starts = np.flatnonzero(known[length:] - known[:-length] == length) if len(words) >= length else []
            if not len(starts):
                continue
            hashed = self.hashes(ids, length)[starts]
            first, end = np.searchsorted(codes, hashed), np.searchsorted(codes, hashed, "right")
            # Most windows stand at one place in the items: these are verified together.
            single, span = np.flatnonzero(end - first == 1), np.arange(length)
            there = places[first[single]]
            same = (self.words[there[:, None] + span] == ids[starts[single][:, None] + span]).all(axis=1)
            items.update(self.owners(there[same]))
            verified, seen = starts[single][same].tolist(), {}
            for n in np.flatnonzero(end - first > 1):
                wanted = ids[starts[n]:starts[n] + length]
                key = wanted.tobytes()
                if key not in seen:
                    there = places[first[n]:end[n]]
                    there = there[(self.words[there[:, None] + span] == wanted).all(axis=1)]
                    seen[key] = len(there) > 0
                    items.update(self.owners(there))
                if seen[key]:
                    verified.append(starts[n])
            hit[verified] += 1
            hit[np.array(verified, np.int64) + length] -= 1
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit[:-1]) > 0, [0]]).astype(np.int8)))
        return len(words), [(int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2])], items


def find_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
              window: int = 10, max_broadcast_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with a struct column ``hits``: ``n_words``, ``spans`` (merged runs of hit
    words, numbered from 0) and ``items`` (ids of the items found, as sorted strings).

    A document word is hit if it lies in any occurrence of an item's window. Items
    with a NULL id hit words but are not listed; NULL texts have no words. A column
    of ``docs`` called ``hits`` is replaced.

    The test items travel as a broadcast of at most ``max_broadcast_bytes`` of text. A
    larger benchmark is dealt into parts, and the documents pass once per part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = benchmark.agg(F.sum(F.octet_length(F.col("text")) + 16)).first()[0] or 0
    parts = 1 + int(size) // max_broadcast_bytes
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col("text"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast([tuple(r) for r in rows])
        found = _scanner(shared, window)(F.col(text_col))
        if part:
            docs = stored(spark, docs, "benchmark-hits")
            found = _merged(F.col("hits"), found)
        docs = docs.withColumn("hits", found)
    return docs


def _scanner(shared: Broadcast, window: int):
    spans = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    kind = pa.struct([("n_words", pa.int64()), ("spans", spans), ("items", pa.list_(pa.string()))])

    def prepare():
        index = WindowIndex(shared.value, window)

        def run(texts: list[str | None]) -> pa.Array:
            rows = []
            for text in texts:
                n_words, hit, items = index.scan(text)
                rows.append({"n_words": n_words, "spans": [{"first": a, "last": b} for a, b in hit],
                             "items": sorted(items - {None})})
            return pa.array(rows, kind)

        return run

    return text_function(prepare, HITS)


def _merged(old: Column, new: Column) -> Column:
    """The hits of two parts of the benchmark as one: spans joined where they meet."""
    ordered = F.array_sort(F.concat(old.spans, new.spans))

    def join(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        meets = (F.size(done) > 0) & (span["first"] <= F.get(done, F.size(done) - 1)["last"] + 1)
        grown = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))).otherwise(
            F.concat(done, F.array(span)))

    empty = F.array().cast("array<struct<first:bigint,last:bigint>>")
    return F.struct(old.n_words.alias("n_words"), F.aggregate(ordered, empty, join).alias("spans"),
                    F.array_sort(F.array_union(old["items"], new["items"])).alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents of ``docs`` without any hit, with their columns as they are."""
    return find_hits(docs, benchmark, text_col, **options).where("size(hits.spans) = 0").drop("hits")


def cut_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All documents of ``docs``, their hit words cut from the text with what stands
    between them. Texts without hits are returned unchanged."""
    ship_package(docs.sparkSession)
    found = find_hits(docs, benchmark, text_col, **options)

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut_words(t.as_py(), [(s["first"], s["last"]) for s in h.as_py()])
                         for t, h in zip(texts, spans)], pa.string())

    text = F.when(F.size("hits.spans") > 0, cut(F.col(text_col), F.col("hits.spans"))).otherwise(F.col(text_col))
    return found.withColumn(text_col, text).drop("hits")


def cut_words(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the words in ``spans`` (numbered as ``words_of`` counts them)."""
    if not text or not spans:
        return text
    raw = text.encode("utf-8", "replace")
    at = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(WORDS_ONLY))]
    kept, end = [], 0
    for first, last in spans:
        kept.append(raw[end:at[first][0]])
        end = at[last][1]
    return b"".join([*kept, raw[end:]]).decode("utf-8")
