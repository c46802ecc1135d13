"""Log files that are still being written, as a stream of complete lines.

The offsets are byte positions just after a line feed, one for each file, so a restart goes
on where the last batch ended and reads only what was appended. A large stretch is cut
into ranges that several tasks read.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from inkwell.session import ship_package
from inkwell.sinks.versions import stored_attempt, write_batch_once
from inkwell.sources.watched import list_folder, open_path

SCHEMA = "part_file string, range_start long, line_in_range long, line string"
ARROW = pa.schema([("part_file", pa.string()), ("range_start", pa.int64()), ("line_in_range", pa.int64()), ("line", pa.string())])
BLOCK = 1 << 20
LINES_A_BATCH = 1000


class Range(InputPartition):
    """The lines of a file that begin from ``start`` to before ``stop``."""

    def __init__(self, name: str, start: int, stop: int, first: bool):
        self.name, self.start, self.stop, self.first = name, start, stop, first


class GrowingLogsReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.range_bytes = options["folder"].rstrip("/") + "/", int(options.get("rangebytes", 64 << 20))

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The end of each file's last complete line, looked for from the end of the file."""
        files, folder = open_path(self.folder)
        found = {}
        for name, info in sorted(list_folder(files, folder).items()):
            if info.type != pafs.FileType.File or name[0] in "._" or not info.size:
                continue
            with files.open_input_file(folder + name) as log:
                stop, at = info.size, -1
                while stop and at < 0:
                    start = max(0, stop - BLOCK)
                    at = log.read_at(stop - start, start).rfind(b"\n")
                    stop = start
            if at >= 0:
                found[name] = stop + at + 1
        return found

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [Range(name, at, min(at + self.range_bytes, stop), at == start.get(name, 0))
                for name, stop in end.items() for at in range(start.get(name, 0), stop, self.range_bytes)]

    def read(self, partition: Range) -> Iterator[pa.RecordBatch]:
        files, folder = open_path(self.folder)
        with io.BufferedReader(files.open_input_file(folder + partition.name), BLOCK) as log:
            at = partition.start
            if not partition.first:  # the line that reaches into this range belongs to the one before
                log.seek(at - 1)
                at += len(log.readline()) - 1
            log.seek(at)
            number, lines = 0, []
            while at < partition.stop:
                line = log.readline()
                at += len(line)
                lines.append(line[:-1].decode("utf-8", "replace"))
                if len(lines) == LINES_A_BATCH or at >= partition.stop:
                    yield pa.RecordBatch.from_arrays([
                        pa.array([partition.name] * len(lines)), pa.array([partition.start] * len(lines), pa.int64()),
                        pa.array(range(number, number + len(lines)), pa.int64()), pa.array(lines, pa.string())], schema=ARROW)
                    number, lines = number + len(lines), []


class GrowingLogs(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> GrowingLogsReader:
        return GrowingLogsReader(self.options)


def follow_logs(spark: SparkSession, folder: str, range_bytes: int = 64 << 20) -> DataFrame:
    """The stream of complete lines of the log files in ``folder``. Only a line feed ends a
    line. :func:`number_lines` gives a batch its line numbers."""
    ship_package(spark)
    spark.dataSource.register(GrowingLogs)
    return spark.readStream.format("growing_logs").option("folder", folder).option("rangeBytes", str(range_bytes)).load()


def number_lines(batch: DataFrame, totals_dir: str, batch_id: int) -> DataFrame:
    """A micro-batch's lines as part_file, line_no (from 1 in each file) and line.

    Lines are counted by range. What came before this batch is in the last batch's totals,
    one row a file, stored in ``totals_dir``."""
    spark = batch.sparkSession
    last = stored_attempt(spark, totals_dir, batch_id - 1)
    before = spark.read.parquet(last) if last else spark.createDataFrame([], "part_file string, lines long")
    counts = batch.groupBy("part_file", "range_start").agg(F.count("*").alias("lines"))
    write_batch_once(before.unionByName(counts.drop("range_start")).groupBy("part_file").agg(F.sum("lines").alias("lines")),
                     totals_dir, batch_id)
    ranges = Window.partitionBy("part_file").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (counts.withColumn("earlier", F.coalesce(F.sum("lines").over(ranges), F.lit(0))).drop("lines").join(before, "part_file", "left")
              .select("part_file", "range_start", (F.col("earlier") + F.coalesce("lines", F.lit(0)) + 1).alias("first")))
    return batch.join(firsts, ["part_file", "range_start"]).select("part_file", (F.col("first") + F.col("line_in_range")).alias("line_no"), "line")
