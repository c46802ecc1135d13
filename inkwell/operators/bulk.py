"""Labelling through a model's bulk service: request files of limited size go out, answer
files come back in any order.

Each distinct message is one request, whichever documents share it, so replayed and
repeated documents cost nothing. A request's id is the MD5 of its message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.reply import labels_or_error
from inkwell.schemas import CATEGORIES

REQUEST_SCHEMA = "file_no BIGINT, request_id STRING, message STRING"
ANSWER_SCHEMA = "request_id STRING, reply STRING"


def request_files(requests: DataFrame, max_bytes: int) -> DataFrame:
    """Adds ``file_no`` to stored rows of (request_id, size), ids distinct.

    A file's messages have ``max_bytes`` bytes together at most; a longer message has a file
    of its own, and all T bytes take no more than 2T / max_bytes + 1 files. Small messages are
    laid end to end and cut at every half limit: each goes where it begins, and reaches no
    more than another half limit beyond. Messages above half the limit go alone.

    Running totals are taken in slots by the first four digits of the id. Ids are hashes,
    so the slots fill evenly, and one task only ever orders their 65,536 totals.
    """
    half = max_bytes / 2
    alone = F.col("size") > half
    sized = requests.select("request_id", F.substring("request_id", 1, 4).alias("slot"), alone.alias("alone"),
                            F.when(alone, 0).otherwise(F.col("size")).cast("long").alias("bytes"))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    slots = (sized.groupBy("slot").agg(F.sum("bytes").alias("bytes"), F.count_if("alone").alias("n_alone"))
             .select("slot", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("n_alone").over(earlier), F.lit(0)).alias("alone_before"),
                     F.sum("bytes").over(everything).alias("all_bytes")))
    within = Window.partitionBy("slot").orderBy("request_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("bytes_before") + F.sum("bytes").over(within) - F.col("bytes")
    number = F.col("alone_before") + F.sum(F.col("alone").cast("long")).over(within)
    shared_files = F.ceil(F.col("all_bytes") / half)
    return (sized.join(F.broadcast(slots), "slot")
            .select("request_id", F.when(F.col("alone"), shared_files + number - 1)
                    .otherwise(F.floor(start / half)).cast("long").alias("file_no")))


def write_requests(messages: DataFrame, requests_dir: str, max_bytes: int) -> DataFrame:
    """Write one JSON-lines file per ``file_no`` for stored rows of (request_id, message),
    repeated ones once, and return (file_no, request_id, message) as written."""
    spark = messages.sparkSession
    sizes = messages.groupBy("request_id").agg(F.first(F.octet_length("message")).alias("size"))
    placed = request_files(sizes, max_bytes)
    once = messages.groupBy("request_id").agg(F.first("message").alias("message"))
    (once.join(placed, "request_id").repartition("file_no").select("file_no", "request_id", "message")
     .write.partitionBy("file_no").json(requests_dir))
    return spark.read.schema(REQUEST_SCHEMA).json(requests_dir)


def stand_in_service(requests: DataFrame, answers_dir: str) -> None:
    """Offline stand-in for the bulk service: one answer per request, written as JSON lines.

    Let h be the first eight hex digits of the request id. The request fails, with no reply,
    when h is a multiple of 41; else the reply names category h mod 7 of the category
    list, the request id as summary and score h mod 10 + 1.
    """
    h = F.conv(F.substring("request_id", 1, 8), 16, 10).cast("long")
    category = F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]), (h % 7 + 1).cast("int"))
    reply = F.concat(F.lit("category: "), category, F.lit(", summary: "), F.col("request_id"),
                     F.lit(", reliability: "), (h % 10 + 1).cast("string"))
    requests.select("request_id", F.when(h % 41 != 0, reply).alias("reply")).write.json(answers_dir)


def join_answers(documents: DataFrame, requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Each document with ``file_no`` and the labels of its request's answer, found by
    ``request_id``; a request that failed or has no answer gives the error labels."""
    answered = (requests.select("request_id", "file_no")
                .join(answers.groupBy("request_id").agg(F.max("reply").alias("reply")), "request_id", "left")
                .select("request_id", "file_no", labels_or_error(F.col("reply")).alias("_labels")))
    return documents.join(answered, "request_id", "left").select(
        *documents.columns, "file_no", "_labels.category", "_labels.summary", "_labels.reliability")
