"""Ingest straight from watched folders of real files.

Each pass scans the folders, gets PDF and image text from a backend run inside the
tasks (:func:`inkwell.operators.extract.render_pages`), stores the six-field records
and their JSON lines, and moves each processed file to its inbox's archive folder. So
a name can be dropped again and is a new file then.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import extract, inbox, records
from inkwell.schemas import RECORD_FIELDS
from inkwell.sinks.files import archive_plan
from inkwell.sinks.tables import write_jsonl, write_table
from inkwell.sinks.versions import exists, read_latest, versions
from inkwell.sources.folders import scan_folders

FILE_KEY = inbox.FILE_KEY
RECORD_COLUMNS = [*FILE_KEY, *RECORD_FIELDS, "extract_failed"]


def _records(files: DataFrame, backend_factory: Callable[[], object] | None, num_partitions: int | None
             ) -> DataFrame:
    if backend_factory:
        pages = extract.render_pages(files, backend_factory, num_partitions)
    elif extract.with_format(files).where(F.col("format").isin("pdf", "image")).isEmpty():
        pages = files.sparkSession.createDataFrame([], extract.PAGE_SCHEMA)
    else:
        raise ValueError("PDF or image files have arrived, and they need a backend_factory")
    return records.build_records(files, pages).select(*RECORD_COLUMNS)


def _complete_lines(spark: SparkSession, out_dir: str, passes: list[tuple[int, str]]) -> None:
    """Write the JSON lines that stopped passes did not write for their records.

    The table ``lines_written`` holds the number of the last version with all its lines."""
    last = read_latest(spark, f"{out_dir}/lines_written", "number long").first()
    open_passes = [(number, path) for number, path in passes if last is None or number > last.number]
    if open_passes:
        missing = spark.read.parquet(*[path for _, path in open_passes])
        if exists(spark, f"{out_dir}/jsonl"):
            written = spark.read.schema("uuid string").json(f"{out_dir}/jsonl")
            missing = missing.join(written, "uuid", "left_anti")
        write_jsonl(missing, f"{out_dir}/jsonl")
        _lines_are_written(spark, out_dir, open_passes[-1][0])


def _lines_are_written(spark: SparkSession, out_dir: str, number: int) -> None:
    write_table(spark.range(number, number + 1, 1, 1).toDF("number"), f"{out_dir}/lines_written")


def ingest_folders(inboxes: DataFrame, out_dir: str, backend_factory: Callable[[], object] | None = None,
                   move_files: bool = True, num_partitions: int | None = None) -> DataFrame:
    """One record per file now in the inboxes' folders; returns the stored records.

    Files that an earlier pass recorded and did not move, because it was stopped or
    could not, are moved now if possible and not recorded again. JSON lines that a
    stopped pass left out are written first. Without a backend, PDFs and images raise.
    """
    spark = inboxes.sparkSession
    roots = [r.root for r in inbox.unique_roots(inboxes).select("root").collect()]
    files = inbox.scan_files(scan_folders(spark, roots), inboxes)
    left = None
    passes = versions(spark, f"{out_dir}/records")
    if passes:
        _complete_lines(spark, out_dir, passes)
        # Any pass can have left files behind: some can never be moved.
        done = spark.read.parquet(*[path for _, path in passes]).select(*FILE_KEY, "file_name").dropDuplicates(FILE_KEY)
        if move_files:
            left = write_table(done.join(files, FILE_KEY, "left_semi"), f"{out_dir}/left_behind")
        files = files.join(done, FILE_KEY, "left_anti")
    stored = write_table(_records(files, backend_factory, num_partitions), f"{out_dir}/records")
    write_jsonl(stored, f"{out_dir}/jsonl")
    _lines_are_written(spark, out_dir, versions(spark, f"{out_dir}/records")[-1][0])
    processed = stored.select(*FILE_KEY, "file_name")
    archive_plan(processed.unionByName(left) if left else processed, inboxes, f"{out_dir}/archive_moves",
                 move_files=move_files)
    return stored


def watch_folders(inboxes: DataFrame, out_dir: str, backend_factory: Callable[[], object] | None = None,
                  pause_seconds: float = 10, passes: int | None = None, num_partitions: int | None = None) -> None:
    """Ingest the folders again and again, each file once, with a pause between passes;
    for ever, or for the given number of passes. It can be stopped and restarted."""
    done = 0
    while passes is None or done < passes:
        if done:
            time.sleep(pause_seconds)
        ingest_folders(inboxes, out_dir, backend_factory, num_partitions=num_partitions)
        done += 1
