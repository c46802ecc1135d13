"""Keyword searches: ranking, ties, repeated rows and empty input."""

import math

from inkwell.operators.reports import search_documents
from inkwell.operators.search import ranked_search

SCHEMA = "doc_id string, content string"


def test_ranks_by_relevance(spark):
    rows = [("c", "Forno forno pane"), ("b", "pane FORNO"), ("a", "pane, forno"), ("d", None), ("e", ""), ("e", "caffè")]
    got = ranked_search(spark.createDataFrame(rows, SCHEMA), ["forno", "forno Forno pane", "zucca", "!", "caffe"], k=2)
    found = {(r["query"], r["rank"]): (r["doc_id"], r["score"]) for r in got.collect()}
    mean = 8 / 6
    rarity = math.log(1 + (6 - 3 + 0.5) / 3.5)
    score = {f: rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * n / mean)) for f, n in ((2, 3), (1, 2))}
    assert found[("forno", 1)] == ("c", round(score[2], 9))
    assert found[("forno", 2)] == ("a", round(score[1], 9))
    assert {q for q, _ in found} == {"forno", "forno Forno pane"} and len(found) == 4


def test_repeated_rows_are_documents_of_their_own(spark):
    index = spark.createDataFrame([("a", "forno")] * 3, SCHEMA)
    assert [r["rank"] for r in ranked_search(index, ["forno"]).orderBy("rank").collect()] == [1, 2, 3]


def test_nothing_to_search(spark):
    index = spark.createDataFrame([("a", "forno")], SCHEMA)
    assert ranked_search(index, []).count() == 0
    assert ranked_search(index.limit(0), ["forno"]).count() == 0
    full = index.selectExpr("*", "'u' as uuid", "'f' as file_name", "'c' as category", "1 as reliability")
    assert search_documents(full, []).count() == 0
