import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from inkwell.llm.divergence import Forest, count_terms, share, shares, source_divergence

from pyspark.sql import functions as F

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(docs, min_docs, top):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    for lang, source in list(counts):
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        groups = {s: {t: c[t] for t in kept} for (g, s), c in counts.items() if g == lang}
        groups[None] = {t: sum(c[t] for c in groups.values()) for t in kept}
        part = {s: {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept} for s, c in groups.items()}
        own = part[source]
        pairs = [(-sum(abs(own[t] - part[s][t]) for t in kept), s.encode()) for s in groups if s not in (None, source)]
        terms = [(part[None][t] - own[t], t.encode()) for t in kept if groups[source][t] and own[t] > part[None][t]]
        for name, found in (("pair", pairs), ("term", sorted(terms)[:top])):
            yield from ((lang, source, name, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found), 1))


def test_divergence_equals_a_plain_computation(spark):
    words = ["the", "The", "é", "É", "x-y", "a1b", "zz", "straße", "of"]
    docs = [(" ".join(words[(i * k) % 9] for k in range(i % 7)), ("en", "de", None)[i % 3], ("hot", "a", "b", None, "hot")[i % 5]) for i in range(400)]
    docs += [("", "en", "silent"), (None, "fr", "x"), ("rare words", "fr", "y"), ("the " * 30_000, "en", "a")]
    table = spark.createDataFrame(docs, "text string, lang string, source string").selectExpr("*", "1 as n", "'t' as term")
    want = sorted(plain_divergence(docs, 20, 3))
    for cells in (1 << 21, 8):
        assert sorted(map(tuple, source_divergence(table, 20, 3, cells).collect())) == want
    assert {("fr", "x", "pair", "y", 0, 1), ("fr", "y", "pair", "x", 0, 1)} <= set(want)
    assert source_divergence(table.limit(0)).count() == 0


def test_a_task_hands_over_each_term_once():
    words = ["".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(80_000)]
    text = " ".join(words)
    texts = [text, None, " ", text.upper() + ".", "aaaa AAAA é", *[text] * 5]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * 9 + [None], "source": ["a"] * 4 + ["b"] * 6})
    counts = Counter()
    for part in count_terms(iter([batch, batch.slice(0, 0), batch.slice(1)])):
        counts.update((*row[:3], *(row[3:] if row[2] else ())) for row in zip(*(c.to_pylist() for c in part.columns)))
    want = Counter({("en", "a", ""): 1, ("en", "b", ""): 1, ("", "b", ""): 1, ("en", "b", "é", 2, 2): 1})
    for word in words:
        extra = word == "aaaa"
        want.update([("en", "a", word, 3, 3), ("en", "b", word, 8 + 4 * extra, 8 + 2 * extra), ("", "b", word, 2, 2)])
    assert counts == want


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-1, 2), min_size=8, max_size=8), min_size=2, max_size=4))
def test_trees_pair_every_leaf_once(rows):
    leaves = np.array(rows)
    pair, a, b, times = Forest(leaves).leaf_pairs(np.zeros(len(rows), int), np.arange(len(rows)))
    found = Counter()
    for p, x, y, n in zip(pair, a, b, times):
        found[p, x, y] += n
    assert found == Counter((p, x, y) for p, row in enumerate(rows) for x, y in zip(rows[0], row))
    assert len(pair) == len(found)


def test_shares_are_exact_for_large_counts(spark):
    cases = [(0, 0, 1), (3, 10, 7), (10**14 + 7, 3 * 10**14, 10**6), (2 * 10**15, 2 * 10**15, 1)]
    want = [1 + 10**9 * (n + 5) // (total + 5 * terms) for n, total, terms in cases]
    table = spark.createDataFrame(cases, "n long, total long, terms long")
    assert [r[0] for r in table.select(share(F.col("n"), F.col("total"), F.col("terms"))).collect()] == want
    assert [int(shares(np.array([n]), np.array([total]), terms)[0]) for n, total, terms in cases] == want
