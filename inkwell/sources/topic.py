"""The record topic and the JSON-lines ingest log as sources.

With the Kafka connector on the classpath, :func:`read_topic_stream` subscribes
to the broker; the frame columns are the broker's own. A stored frame table of
the same shape streams through :func:`inkwell.sources.tables.stream_table`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.schemas import DEFAULT_TOPIC


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None
                      ) -> DataFrame:
    """Subscribe to the topic; start position and per-batch limit are parameters."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def frame_text(frames: DataFrame) -> DataFrame:
    """Frames with their position, time and value as UTF-8 text."""
    return frames.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-lines part files as (part_file, line_no, line).

    Each part file is immutable once written, so it is read whole and split into
    numbered lines; a file's lines stay in one task, bounded by the part size.
    """
    files = (spark.read.text(folder, wholetext=True)
             .select(F.col("_metadata.file_name").alias("part_file"), F.col("value")))
    return (files.select("part_file", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
            .select("part_file", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))
