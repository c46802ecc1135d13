"""Enrichment: prompts, model replies, labels, retries and call audits.

The model is asked for a category, a short summary and a reliability score per
document. Prompt building and reply parsing are native expressions; only the
call itself leaves the JVM (see :mod:`inkwell.operators.model`). A log of
recorded replies can stand in for the model: it is joined on the record uuid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.reply import error_labels, labels_or_error, parse_reply, parse_reply_strict
from inkwell.functions.text import PROMPT_MAX_CHARS, truncate

# The fixed instructions sent with every document (pipeline layout).
SYSTEM_PROMPT = (
    "You read one document at a time, given as its file name and its text, and label it. "
    "Choose the category that fits best among personal, business, game, payment, recipe and "
    "receipt; answer other when none fits or the document cannot be understood. "
    "Summarise what the document holds in fewer than 25 words. "
    "Rate how reliable its information is on a scale from 1 to 10. "
    "Reply with this line and nothing else: "
    "category: <category>, summary: <summary>, reliability: <reliability>"
)

# Instructions that open the single-message layout; fields separated by ';'.
SINGLE_PROMPT_INSTRUCTIONS = (
    "Label the document below. Pick its category among personal, business, game, payment, "
    "recipe, receipt or other, summarise it in fewer than 25 words and rate its reliability "
    "from 1 to 10. Answer only with: category: <category>; summary: <summary>; "
    "reliability: <reliability>"
)


def user_prompt(file_name: Column, content: Column, max_chars: int | None = PROMPT_MAX_CHARS) -> Column:
    """'filename: <name>', a line feed, 'content: <text>'. The text is cut to its
    first ``max_chars`` code points; a NULL name prints as 'None'."""
    text = content if max_chars is None else truncate(content, max_chars)
    return F.concat(F.lit("filename: "), F.coalesce(file_name, F.lit("None")),
                    F.lit("\ncontent: "), text)


def single_document_part(file_name: Column, content: Column) -> Column:
    """'filename: <name>, content: <text>' with the whole text; NULL for a NULL name."""
    return F.concat(F.lit("filename: "), file_name, F.lit(", content: "), content)


def single_prompt(file_name: Column, content: Column) -> Column:
    return F.concat(F.lit(SINGLE_PROMPT_INSTRUCTIONS + "\n"), single_document_part(file_name, content))


def first_calls(replies: DataFrame) -> DataFrame:
    """The recorded call of each uuid: its first attempt, lowest request id."""
    return (replies.where((F.col("attempt") == 1) & F.col("uuid").isNotNull())
            .groupBy("uuid")
            .agg(F.min_by(F.struct("request_id", "reply"), F.col("request_id")).alias("_call"))
            .select("uuid", F.col("_call.request_id").alias("request_id"),
                    F.col("_call.reply").alias("reply")))


def label_with_replies(records: DataFrame, calls: DataFrame, strict: bool = False) -> DataFrame:
    """Attach category, summary and reliability from recorded calls by uuid.

    Records without a call, or whose call failed, get the error labels. A record
    with a NULL uuid joins on a unique key that matches no call, so NULL keys
    spread over all partitions instead of piling into one; AQE splits a hot
    uuid's partition at runtime. The records are read once. With ``strict``,
    replies off the exact requested form also get the error labels.
    """
    never_matches = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in records.columns]).cast("string"))
    keyed = records.withColumn("_key", F.coalesce(F.col("uuid"), never_matches))
    replies = calls.select(F.col("uuid").alias("_key"), "reply")
    labelled = (keyed.join(replies, "_key", "left")
                .withColumn("_labels", parse_reply_strict(F.col("reply")) if strict
                            else labels_or_error(F.col("reply"))).drop("reply", "_key"))
    return labelled.select("*", *[F.col(f"_labels.{c}").alias(c) for c in ("category", "summary", "reliability")]
                           ).drop("_labels")


def request_results(replies: DataFrame) -> DataFrame:
    """One row per request: parsed labels, or the error labels for a failed call."""
    distinct = replies.dropDuplicates(["request_id"])
    return distinct.select("request_id", "uuid",
                           labels_or_error(F.col("reply")).alias("_l"),
                           F.col("reply").isNull().alias("failed")
                           ).select("request_id", "uuid", "_l.*", "failed")


def parsed_replies(replies: DataFrame, sep: str = ",") -> DataFrame:
    """One row per request with a reply, cut into labels by marker positions."""
    distinct = replies.dropDuplicates(["request_id"]).where(F.col("reply").isNotNull())
    return distinct.select("request_id", "uuid", parse_reply(F.col("reply"), sep).alias("_l")
                           ).select("request_id", "uuid", "_l.*")


AUTH_ERROR_PREFIX = "AuthenticationError"


def retry_outcomes(replies: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Replay the retry policy over logged attempts, per uuid.

    Attempts 1..max_attempts are taken in order, one per number (lowest request
    id). A reply stops with 'ok'; an authentication error stops with
    'auth_error' and is never retried; other errors go on. Running out gives
    'failed'. Each uuid holds at most ``max_attempts`` attempts after the first
    grouping, so the per-uuid array is bounded.
    """
    per_attempt = (replies.where(F.col("uuid").isNotNull())
                   .groupBy("uuid", "attempt")
                   .agg(F.min_by(F.struct("reply", "error"), F.col("request_id")).alias("_a")))
    in_range = F.col("attempt").between(1, max_attempts)
    tried = (per_attempt.groupBy("uuid")
             .agg(F.array_sort(F.collect_list(F.when(in_range, F.struct(
                 F.col("attempt"), F.col("_a.reply").alias("reply"), F.col("_a.error").alias("error")))))
                  .alias("_tries")))
    tries = F.col("_tries")
    codes = F.transform(tries, lambda t: F.when(t["reply"].isNotNull(), 1)
                        .when(F.coalesce(t["error"].startswith(AUTH_ERROR_PREFIX), F.lit(False)), 2)
                        .otherwise(0))
    stop = F.array_position(F.transform(codes, lambda c: c != 0), True).cast("int")
    stop_code = F.when(stop > 0, F.element_at(codes, F.greatest(stop, F.lit(1))))
    stop_reply = F.when(stop > 0, F.element_at(tries, F.greatest(stop, F.lit(1)))["reply"])
    status = F.when(stop_code == 1, "ok").when(stop_code == 2, "auth_error").otherwise("failed")
    labels = F.when(status == "ok", parse_reply(stop_reply)).otherwise(error_labels())
    return (tried.select("uuid",
                         F.when(stop > 0, stop).otherwise(F.size(tries)).cast("int").alias("attempts_used"),
                         status.alias("status"), labels.alias("_l"))
            .select("uuid", "attempts_used", "status", "_l.*"))


def call_audit(replies: DataFrame) -> DataFrame:
    """Per uuid: requests, failures, requests logged twice, first calls, top attempt."""
    per_request = (replies.where(F.col("uuid").isNotNull())
                   .groupBy("uuid", "request_id")
                   .agg(F.count(F.lit(1)).alias("_rows"),
                        F.max(F.col("reply").isNull().cast("int")).alias("_failed"),
                        F.max((F.col("attempt") == 1).cast("int")).alias("_first"),
                        F.max("attempt").alias("_attempt")))
    return (per_request.groupBy("uuid")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum("_failed").cast("long").alias("n_failed"),
                 F.sum((F.col("_rows") > 1).cast("int")).cast("long").alias("n_logged_twice"),
                 F.sum("_first").cast("long").alias("n_first_calls"),
                 F.max("_attempt").cast("int").alias("max_attempt")))


def error_class(error: Column) -> Column:
    """The error text before its first ':', the whole text when it has none."""
    return F.substring_index(error, ":", 1)


def error_counts(replies: DataFrame) -> DataFrame:
    """Failed requests per error class, with distinct uuids and first/last times."""
    failed = replies.dropDuplicates(["request_id"]).where(F.col("error").isNotNull())
    return (failed.groupBy(error_class(F.col("error")).alias("error_class"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_distinct("uuid").alias("n_uuids"),
                 F.min("requested_at").alias("first_at"),
                 F.max("requested_at").alias("last_at")))
