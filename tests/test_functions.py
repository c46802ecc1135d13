"""Edge cases of the column functions on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inkwell.functions import files, reply, text, timefmt


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


REPLIES = [
    ("category: recipe, summary: Baked pasta, reliability: 9", "recipe", "Baked pasta", 9),
    ("category: receipt, summary: Milk, eggs, bread, reliability: 10.", "receipt", "Milk, eggs, bread", 10),
    ("category: game, summary: Rules, reliability: 8/10", "game", "Rules", 810),
    ("category: Legal, summary: Lease, reliability: 7.5", "Legal", "Lease", 75),
    ("category: other, summary: Note, reliability: -3", "other", "Note", 3),
    ("category: other, summary: Note, reliability: high", "other", "Note", None),
    ("category: recipe; summary: Pasta; reliability: 9", "recipe; summary: Pasta; reliability:",
     "Pasta; reliability:", 9),
    ("Category: game, Summary: Top 3, Reliability: 7", "game, Summary: Top 3, Reliability:",
     ": game, Summary: Top 3, Reliability:", 37),
    ("I cannot help with that.", "help with that", "help with that", None),
    ("", "", "", None),
    ("\n  category: recipe, summary: x, reliability: ٨", "recipe", "x", 8),
    ("category: game, summary: y, reliability: 99999999999", "game", "y", None),
]


@pytest.mark.parametrize("raw,category,summary,score", REPLIES)
def test_parse_reply(spark, raw, category, summary, score):
    got = one(spark, reply.parse_reply, raw)
    assert (got["category"], got["summary"], got["reliability"]) == (category, summary, score)


def test_failed_call_gets_error_labels(spark):
    got = one(spark, reply.labels_or_error, None)
    assert (got["category"], got["summary"], got["reliability"]) == ("error", "error", -1)


def test_semicolon_layout(spark):
    got = one(spark, lambda c: reply.parse_reply(c, ";"), "category: recipe; summary: Pasta; reliability: 9")
    assert (got["category"], got["summary"], got["reliability"]) == ("recipe", "Pasta", 9)


@pytest.mark.parametrize("raw,accepted,score", [
    ("category: recipe, summary: Pasta, reliability: 9", True, 9),
    ("  category: receipt, summary: a, b, reliability: 10\n", True, 10),
    ("category: recipe, summary: Pasta, reliability: 11", False, -1),
    ("category: Recipe, summary: Pasta, reliability: 9", False, -1),
    ("category: recipe, summary: Pasta, reliability: 8/10", False, -1),
    ("category: recipe, summary: a, reliability: 5, reliability: 6", False, -1),
    (None, False, -1),
])
def test_strict_parse(spark, raw, accepted, score):
    got = one(spark, reply.parse_reply_strict, raw)
    assert (got["accepted"], got["reliability"]) == (accepted, score)


@pytest.mark.parametrize("name,ext", [("a.txt", ".txt"), ("A.PDF", ".PDF"), ("a.tar.gz", ".gz"),
                                      ("README", ""), ("a.", "."), (".txt", ""), (".DS_Store", ""),
                                      ("..a.b", ".b"), ("menu_3.", ".")])
def test_file_extension(spark, name, ext):
    assert one(spark, files.file_extension, name) == ext


@pytest.mark.parametrize("path,fmt", [("/x/a.txt", "text"), ("/x/A.PDF", "pdf"), ("/x/scan.tiff", "image"),
                                      ("/x/scan.tif", "unsupported"), ("/x/a.tar.gz", "unsupported"),
                                      ("/x/README", "unsupported"), ("/x/a.", "unsupported"), ("/x/.txt", "text"),
                                      ("/x/IMG.JPEG", "image")])
def test_detect_format(spark, path, fmt):
    assert one(spark, files.detect_format, path) == fmt


def test_ctime_text(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "UTC"),
                                (dt.datetime(2024, 6, 30, 14, 50, 13, 999999, tzinfo=dt.timezone.utc), "UTC"),
                                (dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "Europe/Rome"),
                                (dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), None)],
                               "t timestamp, tz string")
    got = [r["r"] for r in df.select(timefmt.ctime_text(F.col("t"), F.col("tz")).alias("r")).collect()]
    assert got == ["Mon Jan  1 00:00:00 2024", "Sun Jun 30 14:50:13 2024", "Mon Jan  1 01:00:00 2024",
                   "Mon Jan  1 00:00:00 2024"]


def test_document_uuid_example(spark):
    df = spark.createDataFrame([("a.txt", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))], "p string, t timestamp")
    assert df.select(files.document_uuid(F.col("p"), F.col("t")).alias("u")).first()["u"] == \
        "97a43384-d624-5e71-aa02-eb8e0d03c5b5"


def test_truncate_counts_code_points(spark):
    assert one(spark, text.truncate, "😀" * 2400) == "😀" * 2300


def test_base64_is_one_line(spark):
    got = one(spark, files.content_base64, bytes(range(70)), "v binary")
    assert "\n" not in got and len(got) == 96


def test_newlines_normalized(spark):
    assert one(spark, text.normalize_newlines, "a\r\nb\rc\n") == "a\nb\nc\n"


def test_processing_timestamp_format(spark):
    clock = dt.datetime(2024, 1, 1, 0, 0, 0, 123000, tzinfo=dt.timezone.utc)
    assert one(spark, lambda c: timefmt.processing_timestamp(c), clock, "v timestamp") == \
        "2024-01-01T00:00:00.123+0000"


def test_reply_to_lines(spark):
    assert one(spark, text.reply_to_lines, "category: a; summary: b; reliability: 3") == \
        "category: a\nsummary: b\nreliability: 3"


@pytest.mark.parametrize("raw,is_object", [
    ('{"a":1}', True), ('{}', True), (' {"a":1}\n', True), ('{"a":1} junk', False), ('[{"a":1}]', False),
    ('"text"', False), ('{"a":', False), ('{bad', False), ('', False), (None, False), ('{"a":1,}', False)])
def test_json_object_check(spark, raw, is_object):
    from inkwell.operators.records import is_json_object
    assert one(spark, is_json_object, raw) is is_object


def test_search_tokens_and_filters(spark):
    from inkwell.operators.reports import search_documents
    rows = [("d1", "u1", "a.txt", "recipe", 5, "Il FORNO caldo, for real"),
            ("d2", "u2", "b.txt", "recipe", 6, "forni e fornelli"),
            ("d3", "u3", "c.txt", "other", 7, "un caffe\u0300 al bar"),
            ("d6", "u6", "f.txt", "other", 4, "un caff\u00e8 al bar"),
            ("d4", "u4", "d.txt", "other", 8, "caffè-forno"),
            ("d5", "u5", "e.txt", "other", 9, None)]
    index = spark.createDataFrame(rows, "doc_id string, uuid string, file_name string, category string, "
                                        "reliability int, content string")
    got = {r["doc_id"]: r["matched_terms"] for r in search_documents(index, ["forno", "for", "caffè"]).collect()}
    # d3 spells the accent as a combining mark, which does not match.
    assert got == {"d1": 2, "d4": 2, "d6": 1}
    filtered = search_documents(index, ["forno"], {"category": "other"}).collect()
    assert [r["doc_id"] for r in filtered] == ["d4"]


def test_single_prompt_layout(spark):
    from inkwell.operators.enrich import SINGLE_PROMPT_INSTRUCTIONS, single_prompt
    df = spark.createDataFrame([("a.txt", "line 1\nline 2")], "n string, c string")
    got = df.select(single_prompt(F.col("n"), F.col("c")).alias("p")).first()["p"]
    assert got == SINGLE_PROMPT_INSTRUCTIONS + "\nfilename: a.txt, content: line 1\nline 2"


def test_frame_decoding_edge_cases(spark):
    from inkwell.operators.records import decode_records, drop_counts, filter_nonempty, quarantine_frames
    values = ['{bad', '{}', '[{"content":"a"}]', None, '{"content":" "}',
              '{"content":"a","file_size_mb":"1.5"}', '{"content":5,"z":1}', '{"content":"x","file_size_mb":2}',
              '{"uuid":"u","content":"cut', '"text"']
    frames = spark.createDataFrame([(0, i, v.encode() if v is not None else None) for i, v in enumerate(values)],
                                   "partition int, offset long, value binary")
    got = {r["offset"]: r for r in decode_records(frames).collect()}
    for i in (0, 1, 2, 3, 8, 9):
        assert all(got[i][c] is None for c in ["uuid", "file_name", "file_size_mb", "content"])
    assert got[4]["content"] == " " and got[5]["content"] == "a" and got[5]["file_size_mb"] is None
    assert got[6]["content"] == "5" and got[7]["file_size_mb"] == 2.0
    kept = sorted(r["offset"] for r in filter_nonempty(decode_records(frames)).collect())
    assert kept == [4, 5, 6, 7]
    reasons = {r["offset"]: r["reason"] for r in quarantine_frames(frames).collect()}
    assert reasons == {0: "bad_json", 1: "no_content", 2: "bad_json", 3: "null_value", 8: "bad_json", 9: "bad_json"}
    counts = drop_counts(frames).first()
    assert (counts["n_frames"], counts["n_null_value"], counts["n_bad_json"], counts["n_no_content"],
            counts["n_passed"]) == (10, 1, 4, 1, 4)


def test_ctime_far_dates(spark):
    import time as _time
    stamps = [dt.datetime(2300, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),
              dt.datetime(1960, 2, 29, 12, 0, 1, tzinfo=dt.timezone.utc),
              dt.datetime(9999, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp")
    got = [r["r"] for r in df.select(timefmt.ctime_text(F.col("t")).alias("r")).collect()]
    assert got == [_time.strftime("%a %b %e %H:%M:%S %Y", s.timetuple()) for s in stamps]
