"""Append-only storage for job outputs: nothing a job wrote before is deleted.

A table is a folder of versions ``v=<number>-<id>``; a write adds the next
version, and readers take the newest complete one (its ``_SUCCESS`` marker is
written last). A stream writes each micro-batch to
``query=<id>/batch_id=N/attempt=<id>``; the query id comes from its checkpoint, so a
new checkpoint over an old folder starts a new set of batches;
when a batch is replayed after a stop and a complete attempt already exists,
the batch is not written again, and an attempt cut short by a crash is never
read. Finding complete versions or batches is one glob for ``_SUCCESS`` markers on
the driver, however many there are.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)-[0-9a-f]+$")
_BATCH = re.compile(r"^batch_id=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _subfolders(spark: SparkSession, path: str) -> list[tuple[str, str, bool]]:
    """(name, full path, complete) of each subfolder; complete means it holds _SUCCESS."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        if status.isDirectory():
            p = status.getPath()
            found.append((p.getName(), p.toString(),
                          fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))))
    return found


def _complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that hold a _SUCCESS marker, found with one
    glob call however many folders there are."""
    fs, hpath, jvm = _fs(spark, f"{pattern}/_SUCCESS")
    statuses = fs.globStatus(hpath)
    return [] if statuses is None else [st.getPath().getParent().toString() for st in statuses]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """Complete versions of a table, oldest first."""
    out = []
    for full in _complete_folders(spark, f"{table_dir.rstrip('/')}/v=*"):
        match = _VERSION.match(full.rsplit("/", 1)[-1])
        if match:
            out.append((int(match.group(1)), full))
    return sorted(out)


def next_version_path(spark: SparkSession, table_dir: str) -> str:
    numbers = [int(m.group(1)) for name, _, _ in _subfolders(spark, table_dir)
               if (m := _VERSION.match(name))]
    return f"{table_dir.rstrip('/')}/v={max(numbers, default=0) + 1:010d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version of the table and return the stored rows."""
    path = next_version_path(df.sparkSession, table_dir)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_latest(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    """The newest complete version; an empty frame of ``schema`` (or None) when none."""
    found = versions(spark, table_dir)
    if found:
        return spark.read.parquet(found[-1][1])
    return spark.createDataFrame([], schema) if schema is not None else None


def batch_folder(spark: SparkSession, folder: str, batch_id: int) -> str:
    """Where the running query keeps the attempts of one micro-batch."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    return f"{folder.rstrip('/')}/query={query}/batch_id={batch_id}"


def complete_batches(spark: SparkSession, folder: str) -> list[str]:
    """One complete attempt per query and micro-batch (the last by name when several)."""
    chosen: dict[str, str] = {}
    for full in _complete_folders(spark, f"{folder.rstrip('/')}/query=*/batch_id=*/attempt=*"):
        batch = full.rsplit("/", 1)[0]
        if _BATCH.match(batch.rsplit("/", 1)[-1]) and full > chosen.get(batch, ""):
            chosen[batch] = full
    return sorted(chosen.values())


def read_batches(spark: SparkSession, folder: str, schema: str | None = None,
                 keep_batch_id: bool = False) -> DataFrame:
    """All stored micro-batches of a stream sink, one attempt each, without the
    attempt column (and the query and batch ids unless kept). Empty (with ``schema``)
    before the first batch."""
    paths = complete_batches(spark, folder)
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no complete batch under {folder}")
        return spark.createDataFrame([], schema)
    stored = spark.read.option("basePath", folder.rstrip("/")).parquet(*paths).drop("attempt")
    return stored if keep_batch_id else stored.drop("query", "batch_id")


def stored_attempt(spark: SparkSession, folder: str, batch_id: int) -> str | None:
    attempts = sorted(_complete_folders(spark, f"{batch_folder(spark, folder, batch_id)}/attempt=*"))
    return attempts[-1] if attempts else None


def consume_if_stored(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Run a replayed micro-batch whose output is stored already. A query with state
    needs that, since its state is committed by running the batch."""
    if stored_attempt(batch.sparkSession, folder, batch_id):
        batch.write.format("noop").mode("overwrite").save()


def write_batch_once(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet",
                     options: dict | None = None) -> str:
    """Store one micro-batch's output unless a complete attempt already exists
    (a replay after a stop); returns the stored attempt's path. ``df`` is only
    computed when it is written."""
    spark = df.sparkSession
    done = stored_attempt(spark, folder, batch_id)
    if done:
        return done
    path = f"{batch_folder(spark, folder, batch_id)}/attempt={uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").options(**(options or {})).format(fmt).save(path)
    return path
