"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints link when they differ in at most four bits. The 64 bits form a ring
of five segments. If two fingerprints differ in at most ``4`` bits, some segment
starts a chain of which every prefix stays within its share of the budget: the
first ``l`` segments together differ in at most ``l * 4 / 5`` bits. So the first
segment is equal and the second differs in at most one bit. Fingerprints meet in
buckets keyed by those two segments; inside a bucket the longer prefixes are
checked before the full distance.

A bucket yields links that connect its members, not all of their pairs, and equal
fingerprints are one node, so groups of copies cost no more than single documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import LOWER_ASCII, stored, text_function
from inkwell.llm.components import connected_components
from inkwell.session import ship_package

SEED = 42
MAX_DISTANCE = 4
WIDTHS = (13, 13, 13, 13, 12)
# Runs up to this length are compared by shifting the whole batch against itself.
SHORT_RUN = 24


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles, repeats included, as an unsigned integer.

    A text with fewer words has one shingle; a text without words (or NULL) has
    fingerprint zero."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER_ASCII).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        votes += np.unpackbits(hashes[start:start + 65_536], axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def text_key(text: Column) -> Column:
    """Hash that tells rows of one id apart by their text; NULL has its own value."""
    return F.xxhash64(text.isNull(), text)


def add_fingerprints(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     shingle_words: int = 4) -> DataFrame:
    """(id, text_key, fingerprint) per row; the fingerprint as a signed 64-bit integer."""
    ship_package(docs.sparkSession)

    def prints(texts: list[str | None]) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       text_function(lambda: prints, "long")(F.col(text_col)).alias("fingerprint"))


def _rotations(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each segment, the ring turned so that this segment comes first."""
    offset = 0
    for i, width in enumerate(WIDTHS):
        yield i, (prints << np.uint64(offset)) | (prints >> np.uint64((64 - offset) % 64)) if offset else prints
        offset += width


def bucket_rows(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys and the turned fingerprints to put into them.

    Each fingerprint enters, per segment, the bucket of its own first two segments
    and those reached by clearing one set bit of the second. Of two fingerprints
    one bit apart there, the one with the bit set meets the other in its own bucket."""
    keys, members = [], []
    for i, turned in _rotations(prints):
        first, second = WIDTHS[i], WIDTHS[(i + 1) % len(WIDTHS)]
        head = turned >> np.uint64(64 - first - second)
        tag = np.uint64(i << 26)
        keys.append(head | tag)
        members.append(turned)
        for bit in range(second):
            has = (head >> np.uint64(bit)) & np.uint64(1) == 1
            keys.append((head[has] ^ np.uint64(1 << bit)) | tag)
            members.append(turned[has])
    return np.concatenate(keys), np.concatenate(members)


def _prefix_masks(segment: int) -> list[tuple[np.uint64, int]]:
    """(mask, budget) of every chain prefix of the turned ring, the whole ring last."""
    masks, length = [], 0
    for count in range(1, len(WIDTHS) + 1):
        length += WIDTHS[(segment + count - 1) % len(WIDTHS)]
        masks.append((np.uint64(((1 << length) - 1) << (64 - length)), count * MAX_DISTANCE // len(WIDTHS)))
    return masks


PREFIXES = [_prefix_masks(i) for i in range(len(WIDTHS))]


def _linked(differences: np.ndarray, segment: int) -> np.ndarray:
    """Positions whose differing bits keep every prefix within its budget."""
    alive = np.arange(len(differences))
    for mask, budget in PREFIXES[segment]:
        alive = alive[np.bitwise_count(differences[alive] & mask) <= budget]
    return alive


def link_bucket(members: np.ndarray, segment: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the members of one bucket as its pairs would.

    Each reached member is compared with those not reached yet, so a dense group
    of near copies is done after a few comparisons per member."""
    links, waiting = [], members
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            node = frontier.pop()
            near = _linked(waiting ^ node, segment)
            if len(near):
                reached = waiting[near]
                links.append((np.full(len(reached), node), reached))
                frontier.extend(reached)
                waiting = np.delete(waiting, near)
    return links


def link_runs(keys: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal keys (sorted), as pairs of original fingerprints."""
    left, right = [], []

    def emit(a: np.ndarray, b: np.ndarray, segment: int) -> None:
        turn = sum(WIDTHS[:segment])
        for side, out in ((a, left), (b, right)):
            out.append((side >> np.uint64(turn)) | (side << np.uint64(64 - turn)) if turn else side)

    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    lengths = np.diff(np.append(starts, len(keys)))
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        segment = int(keys[start]) >> 26
        for a, b in link_bucket(members[start:start + length], segment):
            emit(a, b, segment)
    short = np.repeat((lengths > 1) & (lengths <= SHORT_RUN), lengths)
    keys, members = keys[short], members[short]
    for shift in range(1, SHORT_RUN):
        same = np.flatnonzero(keys[shift:] == keys[:-shift])
        if not len(same):
            break
        segments = keys[same] >> np.uint64(26)
        for segment in range(len(WIDTHS)):
            at = same[segments == segment]
            near = at[_linked(members[at] ^ members[at + shift], segment)]
            emit(members[near], members[near + shift], segment)
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """(a, b): links between different fingerprints of the one-column table
    ``prints`` (distinct values) that connect all those within the distance."""
    ship_package(prints.sparkSession)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            keys, members = bucket_rows(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.astype(np.int32)), pa.array(members.view(np.int64))], ["key", "member"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = [], []

        def done(keys: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
            a, b = link_runs(keys, members)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False).astype(np.uint64)
            members = batch.column("member").to_numpy(zero_copy_only=False).view(np.uint64)
            if not len(keys):
                continue
            # The last run may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held_keys and held_keys[-1][-1] != keys[0]):
                yield done(np.concatenate([*held_keys, keys[:cut]]), np.concatenate([*held, members[:cut]]))
                held_keys, held = [], []
            held_keys.append(keys[cut:])
            held.append(members[cut:])
        if held_keys:
            yield done(np.concatenate(held_keys), np.concatenate(held))

    return (prints.mapInArrow(spread, "key int, member long").repartition("key").sortWithinPartitions("key")
            .mapInArrow(link, "a long, b long"))


def _components(docs: DataFrame, text_col: str, id_col: str, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """(id, text_key, fingerprint) per row, and (fingerprint, first) per fingerprint,
    where ``first`` names the component's row with the smallest id, then text key."""
    prints = stored(docs.sparkSession, add_fingerprints(docs, text_col, id_col, shingle_words), "fingerprints")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")
    nodes = stored(docs.sparkSession, prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprint-nodes")
    roots = connected_components(fingerprint_links(nodes.select("fingerprint")))
    labelled = (nodes.join(roots, nodes.fingerprint == roots.node, "left")
                .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("first"))
    return prints, labelled.select("root", "fingerprint").join(smallest, "root").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest id reachable over links between fingerprints,
    the row's own included. Rows with a NULL id take part and are never that
    smallest id; a component of NULL ids alone has NULL. Repeated rows are returned
    as often as they occur. An empty table gives an empty result.
    """
    prints, components = _components(docs, text_col, id_col, shingle_words)
    return prints.join(components, "fingerprint").select("id", "fingerprint", F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                         shingle_words: int = 4) -> DataFrame:
    """One document of each component, with all its columns: the row with the
    smallest id (NULL ids last), of those the one with the smallest text hash, once
    even if the row is repeated."""
    _, components = _components(docs, text_col, id_col, shingle_words)
    kept = components.select("first.id", "first.text_key").distinct()
    key = "_near_duplicate_text_key"
    keyed = docs.withColumn(key, text_key(F.col(text_col)))
    return (keyed.join(kept, keyed[id_col].eqNullSafe(kept.id) & (keyed[key] == kept.text_key), "left_semi")
            .dropDuplicates([id_col, key]).drop(key))
