"""Folder ingest and log shipping as streams.

A listing stream (a stored listing table that grows) is de-duplicated on (path, modificationTime) in the query's state
store: a copy of a listing row is dropped, a path that returns with a later
time is a new file, and nothing is taken twice across restarts. Records,
JSON lines and archive moves of each micro-batch go to ``batch_id=N`` folders,
once: a batch replayed after a stop finds its output stored and is not
extracted, written or archived again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkwell.functions.text import strip_ws
from inkwell.operators import inbox, records
from inkwell.operators.records import is_json_object
from inkwell.schemas import DEFAULT_TOPIC, RECORD_FIELDS
from inkwell.sinks.files import archive_plan, publish_batch
from inkwell.sinks.versions import consume_if_stored, write_batch_once
from inkwell.sources.growing_logs import number_lines

FILE_KEY = inbox.FILE_KEY
RECORD_COLUMNS = [*FILE_KEY, *RECORD_FIELDS, "extract_failed"]
RECORD_SCHEMA = ("path STRING, modificationTime TIMESTAMP, uuid STRING, file_name STRING, file_size_mb FLOAT, "
                 "file_extension STRING, content STRING, last_edit STRING, extract_failed BOOLEAN")
FRAME_SCHEMA = "part_file STRING, line_no BIGINT, topic STRING, value STRING"


def new_files(listing: DataFrame, inboxes: DataFrame) -> DataFrame:
    """Arriving file versions a scan takes, each once. Skipped rows are dropped
    first, so the de-duplication state holds only (path, time) of taken files."""
    return inbox.taken_files(listing, inboxes).dropDuplicates(FILE_KEY)


def start_file_stream(listing: DataFrame, inboxes: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = False, processing_time: str = "10 seconds") -> StreamingQuery:
    """Record every file the scan takes, as it arrives, to a Parquet file sink."""
    taken = new_files(listing, inboxes).select(*FILE_KEY, "length", "inbox_id")
    writer = (taken.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_ingest_stream(listing: DataFrame, inboxes: DataFrame, page_summary: DataFrame, out_dir: str,
                        checkpoint_dir: str, move_files: bool = False, available_now: bool = False,
                        processing_time: str = "10 seconds") -> StreamingQuery:
    """Extract and record each newly arrived file once; write its JSON line and
    archive it. ``page_summary`` is the stored per-file page table."""
    taken = new_files(listing, inboxes)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        consume_if_stored(batch, f"{out_dir}/records", batch_id)
        # Only the pages of this batch's files are joined.
        pages = page_summary.join(batch.select(*FILE_KEY), FILE_KEY, "left_semi")
        built = records.build_records(batch, summary=pages).select(*RECORD_COLUMNS)
        stored = spark.read.parquet(write_batch_once(built, f"{out_dir}/records", batch_id))
        write_batch_once(stored.select(*RECORD_FIELDS), f"{out_dir}/jsonl", batch_id, fmt="json",
                         options={"ignoreNullFields": "false"})
        archive_plan(stored.select(*FILE_KEY, "file_name"), inboxes, f"{out_dir}/archive_moves",
                     move_files=move_files, batch_id=batch_id)

    writer = taken.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def log_frames(lines: DataFrame, default_topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Log lines that are one JSON object, as topic frames.

    The topic is the object's 'tap' member when that is a non-empty string, else
    the default. The value is the object re-serialized with every member kept; a line
    that repeats a member name is passed on as it is.
    """
    text = strip_ws(F.col("line"))
    parsed = F.try_parse_json(text)
    tap = F.try_variant_get(parsed, "$.tap", "variant")
    tap_text = F.when(parsed.isNull(), F.get_json_object(text, "$.tap")).when(
        F.schema_of_variant(tap) == "STRING", F.try_variant_get(parsed, "$.tap", "string"))
    return (lines.where(is_json_object(text))
            .select("part_file", "line_no",
                    F.when(F.coalesce(tap_text, F.lit("")) != "", tap_text).otherwise(F.lit(default_topic))
                    .alias("topic"),
                    F.coalesce(F.to_json(parsed), text).alias("value")))


def start_log_shipper(lines: DataFrame, out_dir: str, checkpoint_dir: str, echo_rows: int = 20,
                      available_now: bool = False, kafka_options: dict | None = None) -> StreamingQuery:
    """Follow the log and publish each record to its topic, echoing records and
    counting lines that fail to parse. The checkpoint keeps the read position.

    ``lines`` is a stream of part_file, line_no and line, or of
    :func:`inkwell.sources.growing_logs.follow_logs`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if "line_no" not in batch.columns:
            batch = number_lines(batch, f"{out_dir}/line_totals", batch_id)
        text = strip_ws(F.col("line"))
        checked = batch.withColumn("_blank", text == "").withColumn("_valid", is_json_object(text)).cache()
        write_batch_once(checked.agg(F.count(F.lit(1)).alias("n_lines"),
                                     F.sum((~F.col("_blank") & ~F.col("_valid")).cast("long")).alias("n_unparsed"),
                                     F.sum(F.col("_blank").cast("long")).alias("n_blank")),
                         f"{out_dir}/metrics", batch_id)
        frames = log_frames(checked.drop("_valid", "_blank"))
        stored = publish_batch(frames, out_dir, batch_id, kafka_options)
        # Every record is echoed to a table; the console shows the first ones.
        write_batch_once(stored.select("topic", "value"), f"{out_dir}/echo", batch_id, fmt="json")
        if echo_rows:
            stored.select("value").show(echo_rows, truncate=False)
        checked.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
