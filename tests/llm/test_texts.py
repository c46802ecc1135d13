import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from inkwell.llm.decontamination import WindowIndex, cut_hits, cut_words, find_hits, remove_contaminated
from inkwell.llm.line_quality import clean_lines, judge_text, repeated_words
from inkwell.llm.site_lines import drop_site_lines, html_lines
from inkwell.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score, train, window_rows

from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_hits(text, items, window):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    hit, found = set(), set()
    for name, item in items:
        own = WORD.findall("".join(c.lower() if c.isascii() else c for c in item or ""))
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(name)
    return len(words), hit, found


texts = st.lists(st.sampled_from(["a", "B", "c1", "é", "x-y", "."]), max_size=30).map(" ".join)


@settings(deadline=None)
@given(texts, st.lists(texts, max_size=4))
def test_hits_equal_a_search_of_every_window(text, items):
    named = [(str(i), t) for i, t in enumerate(items)]
    n_words, spans, found = WindowIndex(named, 3).scan(text)
    covered = {w for a, b in spans for w in range(a, b + 1)}
    assert (n_words, covered, found) == plain_hits(text, named, 3)
    assert all(b + 1 < a for (_, b), (a, _) in zip(spans, spans[1:]))


def test_benchmark_text_with_odd_rows_and_several_parts(spark):
    items = [(1, "alpha beta gamma delta"), (2, "short"), (None, "no name item"), (4, None), (5, "..."), (1, "alpha beta gamma delta")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, "Alpha, beta gamma DELTA! rest"), (2, "nothing here"), (3, None), (4, ""), (5, "a short no name item"), (5, "a short no name item")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hits", F.lit("old"))
    whole = sorted((r.doc_id, str(r.hits)) for r in find_hits(docs, bench).collect())
    parts = sorted((r.doc_id, str(r.hits)) for r in find_hits(docs, bench, max_broadcast_bytes=40).collect())
    assert whole == parts
    assert sorted(r.doc_id for r in remove_contaminated(docs, bench).collect()) == [2, 3, 4]
    cut = {r.doc_id: r.text for r in cut_hits(docs, bench).collect()}
    assert cut == {1: "! rest", 2: "nothing here", 3: None, 4: "", 5: "a "}
    assert find_hits(docs, bench.limit(0)).where("size(hits.spans) > 0").count() == 0
    assert cut_words("é x y", [(1, 1)]) == "é  y"


@given(st.lists(st.sampled_from(["a", "b", "c"]), max_size=40))
def test_repeated_windows_equal_a_count(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    assert repeated_words([w.encode() for w in words]) == len(covered)


def test_lines_are_judged_one_by_one(spark):
    good = "This is a plain sentence that says something about the weather today."
    text = f"{good}\nHome | News | Sport | About\n{good}\nAll rights reserved.\nbuy### now*** it%%% is&&&\n\n"
    cleaned, (n_words, chars, symbols, duplicates, _, lost) = judge_text(text)
    assert cleaned == f"{good}\n{good}\n\n"
    assert (n_words, symbols, duplicates, lost) == (38, 15, 1, 14)
    assert chars == len("".join(text.split()))
    docs = spark.createDataFrame([(1, f"{good} It may rain."), (2, None), (3, ""), (4, "Home | News | Sport | About\n" * 9)],
                                 "doc_id long, text string").withColumn("quality", F.lit(1))
    found = {r.doc_id: (r.quality.base_failed, r.quality.kept) for r in clean_lines(docs).collect()}
    assert found == {1: (False, True), 2: (True, False), 3: (True, False), 4: (True, False)}


def test_site_lines_go_by_share_of_their_site(spark):
    rows = [("a", f"<nav>Menu</nav><p>Page&nbsp;{i} &amp; more</p><script>x</script>") for i in range(10)]
    rows += [("b", "<p>Menu</p><p>own</p>"), (None, None), ("a", "")]
    pages = spark.createDataFrame(rows, "host string, html string").withColumn("lines", F.lit("old"))
    found = drop_site_lines(pages, F.col("host"), html_lines(F.col("html"))).collect()
    assert sorted((r.site, r.text, r.lines, r.dropped_lines) for r in found) == sorted(
        [("a", f"Page {i} & more", 2, 1) for i in range(10)] + [("b", "Menu\nown", 2, 0), ("", "", 0, 0), ("a", "", 0, 0)])


def test_small_sites_lose_their_repeated_lines_too(spark):
    rows = [("small", f"{first}\nown {i}") for i, first in enumerate(["Other", "Footer", "Footer", "Footer"])]
    rows += [("pair", "Menu\none"), ("pair", "Menu\ntwo")]
    rows += [("ten", f"{first}\ntext {i}") for i, first in enumerate(["Menu"] * 4 + ["Rare"] * 2 + [""] * 4)]
    found = drop_site_lines(spark.createDataFrame(rows, "host string, page string"), F.col("host"), F.col("page")).collect()
    left = Counter(line for r in found for line in r.text.split("\n"))
    assert left == Counter({"Other": 1, "Rare": 2, "one": 1, "two": 1} | {f"own {i}": 1 for i in range(4)}
                           | {f"text {i}": 1 for i in range(10)})


def test_windows_cover_every_word():
    counts = np.array([0, 5, 32, 33, 200])
    rows, owner = window_rows(counts)
    for text, count in enumerate(counts):
        seen = set(rows[owner == text].ravel()) - {-1}
        assert seen == set(range(counts[:text].sum(), counts[:text].sum() + count))


def made_up_texts(n, seed=1):
    """Invented sentences; the odd ones hold a made-up insult stem with varying ends."""
    rng = np.random.default_rng(seed)
    words = [a + b for a in "ba de ki lo mu na".split() for b in "ran sel tif dor".split()]
    for i in range(n):
        text = list(rng.choice(words, int(rng.integers(20, 150))))
        if i % 2:
            text[int(rng.integers(len(text)))] = "grumf" + "".join(rng.choice(list("aeiou"), 2))
        yield " ".join(text), i % 2


def test_toxicity_on_held_out_texts(spark):
    texts, labels = zip(*made_up_texts(400))
    model = train(texts, labels)
    held_out, truth = zip(*made_up_texts(200, seed=2))
    assert ((model.score(held_out) >= 0.7) == np.array(truth)).mean() > 0.95
    odd = [None, "", "...", "x" * 100_000, " ".join(held_out * 40)]
    scores = spark.createDataFrame([(t,) for t in odd], "text string").select(toxicity_score(spark, model)(F.col("text")).alias("s"))
    assert all(0 <= r.s <= 1 for r in scores.collect())
    assert scores.collect()[-1].s >= 0.7


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert isinstance(model, ToxicityModel) and 0 <= model.score(["a text"])[0] <= 1


def test_markup_that_is_never_closed_is_read_once(spark):
    pages = ["a<!-- b" * 100_000, "a<script>" * 100_000, "a<i " * 100_000, "a<p " * 100_000, "<p>x</p><!-- no --> y<script>z</script>"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string").select("page_id", html_lines(F.col("html")).alias("t"))
    assert [r.t.strip() for r in rows.orderBy("page_id").collect()] == ["a", "a", "a", "a", "x\n y"]
