import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from inkwell.llm.components import connected_components
from inkwell.llm.simhash import bucket_rows, drop_near_duplicates, fingerprint, link_runs, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(values, linked):
    """Smallest reachable value of each, by comparing all pairs."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@given(st.text(alphabet="aB c\n\té\u00a0", max_size=60))
def test_fingerprint_equals_the_plain_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2**64 - 1), st.lists(st.lists(st.integers(0, 63), max_size=9), min_size=1, max_size=60))
def test_links_connect_exactly_the_close_fingerprints(base, flips):
    values = sorted({base} | {base ^ sum(1 << b for b in set(bits)) for bits in flips})
    keys, members = bucket_rows(np.array(values, np.uint64))
    order = np.argsort(keys, kind="stable")
    a, b = link_runs(keys[order], members[order])
    pairs = {(int(x), int(y)) for x, y in zip(a, b)} | {(int(y), int(x)) for x, y in zip(a, b)}
    assert all(bin(x ^ y).count("1") <= 4 for x, y in pairs)
    assert classes(values, lambda x, y: (x, y) in pairs) == classes(values, lambda x, y: bin(x ^ y).count("1") <= 4)


def test_components_of_paths_stars_and_nulls(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 120)] + [(7, 7), (None, 3)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{n: 0 for n in range(1, 41)}, **{n: 100 for n in range(101, 120)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(4000))
    rows = [(5, "one two three four five", "x"), (3, "ONE two  three four five", "x"), (None, "one two three four five", "x"),
            (9, None, "x"), (8, "", "x"), (8, "", "x"), (1, long, "x"), (2, long.replace("w7 ", "w8 "), "x"),
            (4, "quite another text stands here", "x"), (None, "alone without an id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted(((r.id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (None, 3), (9, 8), (8, 8), (8, 8), (1, 1), (2, 1), (4, 4), (None, None)], key=str)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, 4, 8, None]
    assert near_duplicates(docs.limit(0)).count() == 0
