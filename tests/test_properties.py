"""Property tests: column functions against the Python standard library on
generated inputs, evaluated in batches to keep Spark round trips few."""

import base64
import datetime as dt
import os.path
import time
import unicodedata
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkwell.functions import files, reply, timefmt

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
NAMES = st.lists(st.text(alphabet=st.sampled_from(list("ab.Xé_ -")), min_size=0, max_size=8), min_size=1, max_size=60)


def column(spark, values, schema, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {schema}")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


@SETTINGS
@given(NAMES)
def test_extension_matches_splitext(spark, names):
    assert column(spark, names, "string", files.file_extension) == [os.path.splitext(n)[1] for n in names]


@SETTINGS
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=60))
def test_uuid5_matches_stdlib(spark, names):
    assert column(spark, names, "string", files.uuid5) == [str(uuid.uuid5(uuid.NAMESPACE_OID, n)) for n in names]


@SETTINGS
@given(st.lists(st.binary(max_size=200), min_size=1, max_size=40))
def test_base64_round_trip(spark, blobs):
    got = column(spark, blobs, "binary", files.content_base64)
    assert got == [base64.b64encode(b).decode() for b in blobs]
    assert [base64.b64decode(g) for g in got] == blobs


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=4_102_444_800), min_size=1, max_size=60))
def test_ctime_matches_stdlib(spark, seconds):
    stamps = [dt.datetime.fromtimestamp(s, dt.timezone.utc) for s in seconds]
    got = column(spark, stamps, "timestamp", timefmt.ctime_text)
    assert got == [time.asctime(time.gmtime(s)) for s in seconds]


def plain_parse(r: str):
    """The marker-position cut, written out in plain Python."""
    def cut(start_marker, width, end_marker):
        start = r.find(start_marker) + width
        end = r.find(end_marker) if end_marker else len(r)
        return r[start:end]
    rel = cut("reliability: ", 13, None)
    digits = "".join(str(unicodedata.decimal(c)) for c in rel if unicodedata.decimal(c, None) is not None)
    value = int(digits) if digits else None
    if value is not None and value > 2147483647:
        value = None
    return (cut("category: ", 10, ", summary:").strip(), cut("summary: ", 9, ", reliability:").strip(), value)


PIECES = st.sampled_from(["category: ", "summary: ", "reliability: ", ", summary:", ", reliability:", "recipe",
                          "x", " ", "\n", "7", "١٠", "/", ",", ";", "é", "10."])


@SETTINGS
@given(st.lists(st.lists(PIECES, max_size=10).map("".join), min_size=1, max_size=80))
def test_parse_reply_matches_plain_python(spark, replies):
    got = column(spark, replies, "string", reply.parse_reply)
    assert [(g["category"], g["summary"], g["reliability"]) for g in got] == [plain_parse(r) for r in replies]
