"""Parquet tables by name, read as a batch or as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.sinks.versions import versions


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of ``<tables_dir>/<name>.parquet``: a file, a folder of parts, or a
    table that a job wrote in versions, of which the newest complete one is read."""
    path = table_path(tables_dir, name)
    stored = versions(spark, path)
    return spark.read.parquet(stored[-1][1] if stored else path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table: each new part file is new input.

    A table stored as one file is streamed from its folder with a name filter,
    so only that table's file is taken. ``max_files_per_trigger`` bounds the
    files per micro-batch.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    # Files of any age are taken; the default drops those a week older than the newest.
    reader = spark.readStream.schema(schema).option("maxFileAge", "3650000d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
