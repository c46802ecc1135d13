"""Batch jobs over topic frames: decoding, filtering, prompts and enrichment.

The enrichment uses the model-call log as the model: each record's recorded
first call is joined on its uuid. Jobs that label rows write them once and
return the stored table, so a reader never triggers another model request.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.reply import labels_or_error
from inkwell.functions.text import truncate
from inkwell.functions.timefmt import processing_timestamp
from inkwell.operators import bulk, enrich, long_texts, records
from inkwell.operators.model import DigestStandInModel, SingleMessageStandIn, call_model as run_model_calls
from inkwell.schemas import CATEGORIES, RECORD_FIELDS
from inkwell.session import fresh_dir
from inkwell.sinks.index import merge_by_key
from inkwell.sinks.tables import write_table
from inkwell.sinks.versions import next_version_path
from inkwell.sources.tables import read_table

FRAME_KEY = records.FRAME_KEY


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.filter_nonempty(records.decode_records(_frames(spark, tables_dir)))


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each frame parsed into the six record fields."""
    return records.decode_records(_frames(spark, tables_dir))


def filter_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records with content."""
    return _kept(spark, tables_dir)


def quarantine_bad_frames(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every dropped frame with its reason to a quarantine table."""
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    return write_table(records.quarantine_frames(_frames(spark, tables_dir)), out_dir)


def decode_drop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: frames lost by reason and passed."""
    return records.drop_counts(_frames(spark, tables_dir))


def read_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON-lines log as typed records, corrupt lines flagged."""
    return records.read_log_lines(read_table(spark, tables_dir, "ingest_lines"))


def build_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's user message per kept frame (content cut to 2,300 characters)."""
    kept = _kept(spark, tables_dir)
    return kept.select(*FRAME_KEY, "uuid", enrich.user_prompt(F.col("file_name"), F.col("content")).alias("prompt"))


def truncate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content cut for the prompt, with a flag when cut."""
    kept = _kept(spark, tables_dir)
    return kept.select(*FRAME_KEY, truncate(F.col("content")).alias("content_cut"),
                       (F.length("content") > F.lit(2300)).alias("was_cut"))


def build_prompt_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single-message layout's document part, uncut."""
    kept = _kept(spark, tables_dir)
    return kept.select(*FRAME_KEY, enrich.single_document_part(F.col("file_name"), F.col("content"))
                       .alias("document_part"))


def labelled_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept frames with the recorded model's labels (one lookup per frame)."""
    calls = enrich.first_calls(read_table(spark, tables_dir, "model_replies"))
    return enrich.label_with_replies(_kept(spark, tables_dir), calls)


def enrich_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category, summary and score per kept frame from the recorded calls."""
    return labelled_frames(spark, tables_dir).select(*FRAME_KEY, "uuid", "file_name", "category",
                                                      "summary", "reliability")


def enrich_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    clock: datetime | None = None) -> DataFrame:
    """Label every frame of the topic history and write the enriched table once,
    as a new version at ``out_dir`` that replaces an earlier backfill for
    readers (older versions are kept); returns the stored rows. ``clock`` fixes
    the processing time stamped on every row (default: now)."""
    out_dir = out_dir or fresh_dir(spark, "enriched")
    stamp = processing_timestamp(F.lit(clock).cast("timestamp") if clock is not None else None)
    enriched = (labelled_frames(spark, tables_dir)
                .withColumn("timestamp", stamp)
                .select(*FRAME_KEY, *RECORD_FIELDS, "category", "summary", "reliability", "timestamp"))
    return write_table(enriched, out_dir)


UPSERT_COLUMNS = [*RECORD_FIELDS, "category", "summary", "reliability", "partition", "offset"]


def index_upsert_by_uuid(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Merge the labelled frames into the index keyed by uuid: the frame with the
    latest topic time wins, ties by higher partition then higher offset. Frames
    without uuid go to a quarantine table beside the index.

    The frame time rides along from decoding, so the topic is read once."""
    index_dir = index_dir or fresh_dir(spark, "index")
    decoded = records.decode_frames(_frames(spark, tables_dir)).select(
        *FRAME_KEY, F.col("timestamp").alias("frame_time"), *RECORD_FIELDS)
    calls = enrich.first_calls(read_table(spark, tables_dir, "model_replies"))
    labelled = write_table(enrich.label_with_replies(records.filter_nonempty(decoded), calls),
                           fresh_dir(spark, "upsert-staging"))
    write_table(labelled.where(F.col("uuid").isNull()), f"{index_dir}/_no_uuid")
    merged = merge_by_key(labelled.where(F.col("uuid").isNotNull())
                          .select(*UPSERT_COLUMNS, "frame_time"),
                          index_dir, "uuid", ["frame_time", "partition", "offset"])
    return merged.select(*UPSERT_COLUMNS)


def call_model(spark: SparkSession, tables_dir: str, client_factory=DigestStandInModel,
               out_dir: str | None = None, num_partitions: int | None = None,
               max_attempts: int = 1) -> DataFrame:
    """One model request per kept frame; the reply or the error is stored once.
    ``max_attempts`` above 1 retries failed requests (never authentication errors).

    The default client is the offline stand-in model; pass a factory for a real
    endpoint, e.g. ``lambda: ChatCompletionsClient(url, model)``.
    """
    out_dir = out_dir or fresh_dir(spark, "model-calls")
    prompts = _kept(spark, tables_dir).withColumn(
        "prompt", enrich.user_prompt(F.col("file_name"), F.col("content")))
    partitions = num_partitions or spark.sparkContext.defaultParallelism
    calls = run_model_calls(prompts, "prompt", client_factory, [*FRAME_KEY, "uuid"],
                            num_partitions=partitions, max_attempts=max_attempts)
    return write_table(calls, out_dir)


def bulk_label_backlog(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       max_file_bytes: int = 200_000, service=bulk.stand_in_service) -> DataFrame:
    """Label the whole topic through the model's bulk service, each distinct message once.

    ``service`` is given the written requests and the folder for its answers, JSON lines of
    (request_id, reply); the default is an offline stand-in.
    """
    out_dir = out_dir or fresh_dir(spark, "bulk-labels")
    message = enrich.user_prompt(F.col("file_name"), F.col("content"))
    documents = write_table(_kept(spark, tables_dir).select(*FRAME_KEY, "uuid", message.alias("message"))
                            .withColumn("request_id", F.md5("message")), f"{out_dir}/documents")
    run_dir = fresh_dir(spark, "bulk-requests")
    requests = bulk.write_requests(documents.select("request_id", "message"), f"{run_dir}/requests", max_file_bytes)
    service(requests, f"{run_dir}/answers")
    answers = spark.read.schema(bulk.ANSWER_SCHEMA).json(f"{run_dir}/answers")
    return write_table(bulk.join_answers(documents.select(*FRAME_KEY, "uuid", "request_id"), requests, answers),
                       f"{out_dir}/labels")


def label_long_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         summarize=long_texts.stand_in_summaries) -> DataFrame:
    """Label documents from their whole text: long ones are summarized piece by piece until
    they fit into one request. The labels are an offline stand-in's, by the MD5 of that request."""
    out_dir = out_dir or fresh_dir(spark, "long-documents")
    kept = write_table(_kept(spark, tables_dir).select(*FRAME_KEY, "uuid", "file_name", F.col("content").alias("text"))
                       .withColumn("id", F.monotonically_increasing_id()), f"{out_dir}/documents")
    final = long_texts.condense(kept, summarize)
    h = F.conv(F.substring(F.md5(enrich.user_prompt(F.col("file_name"), F.col("text"))), 1, 8), 16, 10).cast("long")
    category = F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]), (h % 7 + 1).cast("int"))
    labelled = kept.drop("text").join(final, "id").select(
        *FRAME_KEY, "uuid", "file_name", category.alias("category"), F.substring("text", 1, 600).alias("summary"),
        (h % 10 + 1).cast("int").alias("reliability"), (F.col("n_pieces") + 1).alias("n_requests"))
    return write_table(labelled, f"{out_dir}/labels")


def category_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn categories from the index, predict them for the kept frames, save the
    model, and store the agreement with the recorded model's labels."""
    from inkwell.operators import classifier

    out_dir = out_dir or fresh_dir(spark, "classifier")
    training = classifier.training_rows(read_table(spark, tables_dir, "index_docs"))
    if training.limit(1).count() == 0:
        raise ValueError("the index holds no document labelled with one of the categories to learn from")
    model = classifier.fit_classifier(training)
    model.write().save(next_version_path(spark, f"{out_dir}/model"))
    predictions = write_table(classifier.predict_categories(model, _kept(spark, tables_dir), FRAME_KEY),
                              f"{out_dir}/predictions")
    write_table(classifier.agreement(predictions, enrich_documents(spark, tables_dir), FRAME_KEY),
                f"{out_dir}/agreement")
    return predictions


def enrichment_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of a document's first frame: documents, documents with a first
    model call, and the delay in seconds from first frame to that call (approximate
    median and 90th percentile, and the maximum), to watch the model queue."""
    from inkwell.functions.timefmt import utc_day

    frames = _frames(spark, tables_dir).select(*FRAME_KEY, "timestamp")
    kept = _kept(spark, tables_dir).where(F.col("uuid").isNotNull()).join(frames, FRAME_KEY)
    first_seen = kept.groupBy("uuid").agg(F.min("timestamp").alias("first_frame"))
    replies = read_table(spark, tables_dir, "model_replies")
    first_call = (replies.where((F.col("attempt") == 1) & F.col("uuid").isNotNull())
                  .groupBy("uuid").agg(F.min_by("requested_at", "request_id").alias("called_at")))
    lag = (F.unix_micros("called_at") - F.unix_micros("first_frame")) / F.lit(1e6)
    docs = first_seen.join(first_call, "uuid", "left").withColumn("lag_sec", lag)
    return (docs.groupBy(utc_day(F.col("first_frame")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_documents"),
                 F.count("called_at").alias("n_called"),
                 F.percentile_approx("lag_sec", 0.5, 10000).alias("p50_lag_sec"),
                 F.percentile_approx("lag_sec", 0.9, 10000).alias("p90_lag_sec"),
                 F.max("lag_sec").alias("max_lag_sec")))


def enrich_single_message(spark: SparkSession, tables_dir: str, client_factory=SingleMessageStandIn) -> DataFrame:
    """Labels through the single-message layout: one user message with the whole content and
    no system message, sent once, and a reply with ';' between its fields."""
    prompts = _kept(spark, tables_dir).withColumn("prompt", enrich.single_prompt(F.col("file_name"), F.col("content")))
    answers = run_model_calls(prompts, "prompt", client_factory, [*FRAME_KEY, "uuid", "file_name"], system_prompt=None, max_attempts=1)
    labelled = answers.withColumn("_l", labels_or_error(F.col("reply"), ";"))
    return write_table(labelled.select(*FRAME_KEY, "uuid", "file_name", "_l.category", "_l.summary", "_l.reliability"),
                       fresh_dir(spark, "single-message"))
