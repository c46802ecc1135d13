"""Streams over old folders: new checkpoints, old part files, stops inside a batch."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from inkwell.operators import records
from inkwell.plans import dashboard, topic
from inkwell.sinks.versions import read_batches
from inkwell.sources.tables import read_table
from inkwell.streaming import ingest_stream as ist


def parts(spark, source, tables, name):
    """The table in two part files, the second with a file time far in the past."""
    read_table(spark, source, name).repartition(2).write.parquet(f"{tables}/{name}.parquet")
    old = sorted(glob.glob(f"{tables}/{name}.parquet/part-*"))[1]
    os.utime(old, (1_000_000_000, 1_000_000_000))


def forget_last_commit(checkpoint):
    """What a stop between a batch's output and its commit leaves behind."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(p.rsplit("/", 1)[1]))
    for path in (commits[-1], os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")):
        if os.path.exists(path):
            os.remove(path)


def test_json_is_read_strictly(spark):
    # Invented frames, most of them broken on purpose.
    values = {1: '{"content": "ok", "file_size_mb": 1.5}', 2: '{"content": {"a": 1}, "uuid": "u"}', 3: '{"content": "{a}"}',
              4: '{"file_size_mb": "NaN", "content": "x"}', 5: '{"content": "a"}{"content": "b"}', 6: '{"content": "a"} x}',
              7: "{'content': 'a'}", 8: '{"content": "it\'s"}', 9: '{"content": [1]}', 10: '{"content": 5}'}
    frames = spark.createDataFrame([(0, k, v.encode()) for k, v in values.items()], "partition int, offset long, value binary")
    rows = {r.offset: r for r in records.decode_frames(frames).collect()}
    assert {k: r.content for k, r in rows.items()} == {1: "ok", 2: None, 3: "{a}", 4: "x", 5: None, 6: None, 7: None,
                                                       8: "it's", 9: None, 10: "5"}
    assert [k for k, r in rows.items() if not r._valid] == [5, 6, 7]
    assert rows[2].uuid == "u" and rows[4].file_size_mb is None


def test_a_log_line_that_repeats_a_member_is_published(spark):
    lines = spark.createDataFrame([("p", 1, '{"a": 1, "a": 2}'), ("p", 2, "{}{}")], "part_file string, line_no long, line string")
    assert [(r.topic, r.value) for r in ist.log_frames(lines).collect()] == [("docstojson", '{"a": 1, "a": 2}')]


def test_charts_over_a_repeated_backfill_equal_those_of_one(spark, sf001):
    def charts(runs):
        return sorted(map(tuple, dashboard.backfill_dashboard(spark, sf001, runs=runs).collect()), key=str)

    assert charts(1) == charts(2)


def test_repair_leaves_only_failed_rows_flagged(spark, sf001, scratch):
    rows = dashboard.repair_failed_enrichments(spark, sf001, f"{scratch}/index_docs.parquet")
    assert rows.count() == read_table(spark, sf001, "index_docs").count()
    flagged = dashboard.validate_enrichment(spark, scratch).select("doc_id")
    failed = rows.where(F.col("status") == "failed").select("doc_id")
    assert failed.exceptAll(flagged).count() == flagged.exceptAll(failed).count() == 0
