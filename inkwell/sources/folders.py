"""Watched folders of real files, read with Spark's ``binaryFile`` source.

They give the listing shape (path, modificationTime, length, content) that the ingest
jobs take. A folder is watched by scanning it again, since a streaming file source
never takes a path twice, even when the file is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_folders(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Every file now directly in the given folders, with its bytes, in one scan. Local
    paths, which come back as 'file:/...', are given as plain paths."""
    listing = spark.read.format("binaryFile").load(roots)
    return listing.withColumn("path", F.regexp_replace("path", r"^file:(?=/)", ""))
