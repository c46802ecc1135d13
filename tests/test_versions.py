"""Append-only outputs: new versions never delete old ones, incomplete writes are
never read, and a replayed micro-batch is not written twice."""

import os

from inkwell.plans import topic
from inkwell.sinks import versions


def test_versions_keep_history_and_skip_incomplete(spark, scratch):
    table = f"{scratch}/t"
    versions.write_version(spark.createDataFrame([(1,)], "x int"), table)
    os.makedirs(f"{table}/v=0000000009-deadbeef")
    with open(f"{table}/v=0000000009-deadbeef/part-0.parquet", "wb") as fh:
        fh.write(b"made-up partial write for the test")
    second = versions.write_version(spark.createDataFrame([(2,)], "x int"), table)
    assert [r["x"] for r in second.collect()] == [2]
    assert len(versions.versions(spark, table)) == 2
    assert [r["x"] for r in versions.read_latest(spark, table).collect()] == [2]
    assert versions.read_latest(spark, f"{scratch}/none", "x int").count() == 0


def test_batch_written_once(spark, scratch):
    folder = f"{scratch}/sink"
    versions.write_batch_once(spark.createDataFrame([(1,)], "x int"), folder, 0)
    versions.write_batch_once(spark.createDataFrame([(99,)], "x int"), folder, 0)
    assert len(os.listdir(f"{folder}/query=none/batch_id=0")) == 1
    versions.write_batch_once(spark.createDataFrame([(2,)], "x int"), folder, 1)
    got = versions.read_batches(spark, folder, keep_batch_id=True)
    assert sorted((r["batch_id"], r["x"]) for r in got.collect()) == [(0, 1), (1, 2)]


def test_backfill_rerun_adds_a_version(spark, sf001, scratch):
    first = topic.enrich_backfill(spark, sf001, scratch).count()
    second = topic.enrich_backfill(spark, sf001, scratch).count()
    assert first == second == versions.read_latest(spark, scratch).count()
    assert len(versions.versions(spark, scratch)) == 2


def test_backfill_with_fixed_clock(spark, sf001, scratch):
    import datetime as dt
    clock = dt.datetime(2024, 1, 1, 0, 0, 0, 123000, tzinfo=dt.timezone.utc)
    stored = topic.enrich_backfill(spark, sf001, scratch, clock=clock)
    assert [r["timestamp"] for r in stored.select("timestamp").distinct().collect()] == \
        ["2024-01-01T00:00:00.123+0000"]
