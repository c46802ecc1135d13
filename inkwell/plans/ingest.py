"""Batch jobs over the watched folders: scan, extract, build records, publish.

The folder listing is a table shaped like Spark's ``binaryFile`` source
(path, modificationTime, length, content); :func:`inkwell.sources.folders.scan_folders`
produces it from real folders. Page text of PDFs and images comes from the page
table (recorded backend output or :func:`inkwell.operators.extract.render_pages`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.files import content_base64 as base64_expr
from inkwell.functions.files import detect_format as format_expr
from inkwell.functions.files import document_uuid as uuid_expr
from inkwell.functions.files import file_extension as extension_expr
from inkwell.functions.files import file_name as name_expr
from inkwell.functions.timefmt import ctime_text
from inkwell.operators import extract, inbox, records
from inkwell.operators.enrich import user_prompt
from inkwell.operators.model import stand_in_labels
from inkwell.functions.reply import error_labels
from inkwell.schemas import DEFAULT_TOPIC, RECORD, RECORD_FIELDS
from inkwell.session import fresh_dir
from inkwell.sinks.files import archive_plan, publish_frames
from inkwell.sinks.tables import write_jsonl, write_table
from inkwell.sources.tables import read_table

FILE_KEY = inbox.FILE_KEY


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inbox_files")


def _inboxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inboxes")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_pages")


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inbox.distinct_files(_listing(spark, tables_dir))


def scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a batch scan takes, with their inbox columns.

    Only text files are decoded from their bytes; PDF and image text comes from
    the page table. Dropping the other files' bytes before the de-duplication
    shuffle keeps opaque binaries out of it.
    """
    listing = _listing(spark, tables_dir)
    listing = listing.withColumn("content", F.when(format_expr(F.col("path")) == "text", F.col("content")))
    return inbox.scan_files(listing, _inboxes(spark, tables_dir))


def scan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a batch scan of the watched folders takes, with their inbox."""
    return scanned(spark, tables_dir).select(*FILE_KEY, "length", "inbox_id")


def skipped_files_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the scan skips (outside any inbox, in a subfolder, hidden, empty), with the reason."""
    return inbox.skipped_files(_listing(spark, tables_dir), _inboxes(spark, tables_dir))


def redropped_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths dropped more than once, with first and last time."""
    return inbox.redropped_names(_listing(spark, tables_dir))


def detect_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extractor class of each file by its path ending."""
    files = _distinct(spark, tables_dir)
    return files.select(*FILE_KEY, format_expr(F.col("path")).alias("format"))


def file_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base name and extension as records store them."""
    files = _distinct(spark, tables_dir)
    name = name_expr(F.col("path"))
    return files.select(*FILE_KEY, name.alias("file_name"), extension_expr(name).alias("file_extension"))


def last_edit_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ctime text of each file's time in its inbox's zone (UTC outside inboxes)."""
    files = inbox.assign_inbox(_distinct(spark, tables_dir).select(*FILE_KEY), _inboxes(spark, tables_dir))
    return files.select(*FILE_KEY, ctime_text(F.col("modificationTime"), F.col("time_zone")).alias("last_edit"))


def document_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable UUIDv5 of path and modification time."""
    files = _distinct(spark, tables_dir)
    return files.select(*FILE_KEY, uuid_expr(F.col("path"), F.col("modificationTime")).alias("uuid"))


def content_base64(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File bytes as one-line Base64."""
    files = _distinct(spark, tables_dir)
    return files.select(*FILE_KEY, base64_expr(F.col("content")).alias("content_base64"))


def _of_format(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    files = extract.with_format(_distinct(spark, tables_dir).select(*FILE_KEY, "length", "content"))
    return extract.attach_pages(files.where(F.col("format") == fmt), _pages(spark, tables_dir))


def extract_txt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text files decoded as strict UTF-8 with normalized line ends."""
    files = extract.with_format(_distinct(spark, tables_dir))
    return (files.where(F.col("format") == "text")
            .select(*FILE_KEY, extract.decode_text_file(F.col("content")).alias("content")))


def extract_image_ocr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OCR text of an image's first frame."""
    return _of_format(spark, tables_dir, "image").select(*FILE_KEY, F.col("first_page_ocr").alias("content"))


def extract_pdf_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A PDF's text layers joined in page order."""
    return _of_format(spark, tables_dir, "pdf").select(*FILE_KEY, extract.pdf_layer_text().alias("text"))


def extract_pdf_ocr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A PDF's OCR text joined in page order."""
    return _of_format(spark, tables_dir, "pdf").select(*FILE_KEY, extract.pdf_ocr_text().alias("text"))


def extract_pdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text layer, or OCR when the whole layer is empty or unreadable."""
    return _of_format(spark, tables_dir, "pdf").select(
        *FILE_KEY, extract.pdf_content().alias("content"), extract.pdf_uses_ocr().alias("used_ocr"))


def _extracted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_content(scanned(spark, tables_dir), _pages(spark, tables_dir))


def extract_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scanned file's text by format; failures isolated per file."""
    return _extracted(spark, tables_dir).select(*FILE_KEY, "format", F.col("text").alias("content"),
                                                "extract_failed")


def extraction_failures(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Files whose text could not be extracted, written to their own table."""
    out_dir = out_dir or fresh_dir(spark, "extraction-failures")
    failed = (_extracted(spark, tables_dir).where(F.col("extract_failed"))
              .select(*FILE_KEY, "format", extract.failure_reason().alias("reason")))
    return write_table(failed, out_dir)


def pdf_fallback_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per PDF: pages, empty-layer pages, failed layer, OCR use and lost pages."""
    pdfs = _extracted(spark, tables_dir).where(F.col("format") == "pdf")
    n_empty = F.coalesce(F.col("n_empty_layer_pages"), F.lit(0)).cast("int")
    used = extract.pdf_uses_ocr()
    return pdfs.select(*FILE_KEY, F.coalesce(F.col("n_pages"), F.lit(0)).cast("int").alias("n_pages"),
                       n_empty.alias("n_empty_layer_pages"),
                       extract.pdf_layer_text().isNull().alias("layer_failed"),
                       used.alias("used_ocr"), ((~used) & (n_empty > 0)).alias("lost_pages"))


RECORD_COLUMNS = [*FILE_KEY, *RECORD_FIELDS, "extract_failed"]


def build_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-field record of every scanned file; writes nothing, moves nothing."""
    return records.build_records(scanned(spark, tables_dir), _pages(spark, tables_dir)).select(*RECORD_COLUMNS)


def ingest_inbox_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       move_files: bool = False) -> DataFrame:
    """Turn every scanned file into a record, write the records as JSON lines and
    archive the files.

    The records are stored once as a table (``<out_dir>/records``), the JSON
    lines (``<out_dir>/jsonl``) are written from it, and the archive moves
    (``<out_dir>/archive_moves``) are listed per file. With ``move_files`` the
    moves are carried out by the tasks; otherwise they are only planned, which
    is the right mode when the listing describes files this cluster cannot reach.
    """
    out_dir = out_dir or fresh_dir(spark, "ingest")
    built = records.build_records(scanned(spark, tables_dir), _pages(spark, tables_dir))
    stored = write_table(built.select(*RECORD_COLUMNS), f"{out_dir}/records")
    write_jsonl(stored, f"{out_dir}/jsonl")
    archive_plan(stored.select(*FILE_KEY, "file_name"), _inboxes(spark, tables_dir),
                 f"{out_dir}/archive_moves", move_files=move_files)
    return stored


def files_to_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   topic: str = DEFAULT_TOPIC, move_files: bool = False) -> DataFrame:
    """Publish one JSON frame per scanned file straight to the record topic.

    Frames already published (by path and time) are skipped, so a re-run after a
    stop sends each frame once. Returns the frames of this run's records. The files are
    then archived with ``move_files``, else their moves are planned.
    """
    out_dir = out_dir or fresh_dir(spark, "files-to-topic")
    built = records.build_records(scanned(spark, tables_dir), _pages(spark, tables_dir))
    stored = write_table(built.select(*RECORD_COLUMNS), f"{out_dir}/records")
    frames = stored.select(*FILE_KEY, F.lit(topic).alias("topic"), records.record_json().alias("value"))
    publish_frames(frames, f"{out_dir}/topic", FILE_KEY)
    archive_plan(stored.select(*FILE_KEY, "file_name"), _inboxes(spark, tables_dir),
                 f"{out_dir}/archive_moves", move_files=move_files)
    return frames


def _transported(stored: DataFrame) -> DataFrame:
    """Records carried as JSON text and decoded again, then filtered."""
    carried = stored.select("uuid", records.record_json().alias("_json"))
    decoded = carried.select(F.from_json(F.col("_json"), RECORD).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in RECORD_FIELDS])
    return records.filter_nonempty(decoded)


def _stand_in_labelled(kept: DataFrame) -> DataFrame:
    prompt = user_prompt(F.col("file_name"), F.col("content"))
    labels = F.coalesce(stand_in_labels(prompt, F.col("file_name")), error_labels())
    return kept.withColumn("_l", labels).select(
        *RECORD_FIELDS, "_l.category", "_l.summary", "_l.reliability")


def end_to_end_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Files to enriched index rows with the stand-in model: extraction, records,
    JSON transport, filtering, one stand-in call per record, then a written table."""
    out_dir = out_dir or fresh_dir(spark, "end-to-end")
    built = records.build_records(scanned(spark, tables_dir), _pages(spark, tables_dir))
    labelled = _stand_in_labelled(_transported(built))
    return write_table(labelled, f"{out_dir}/index")


def end_to_end_category_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stand-in score per category over the whole file-to-label flow."""
    labelled = end_to_end_index(spark, tables_dir)
    return (labelled.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.avg(F.col("reliability").cast("double")).alias("avg_reliability")))


def inbox_format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inbox and detected format: file versions listed, taken and skipped by
    the scan, and MB taken, to size extraction and model capacity per folder."""
    listing = _listing(spark, tables_dir).drop("content")
    files = inbox.classify_scan(listing, _inboxes(spark, tables_dir)).dropDuplicates(FILE_KEY)
    taken = F.col("skip_reason").isNull()
    return (files.groupBy("inbox_id", format_expr(F.col("path")).alias("format"))
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count(F.when(taken, 1)).alias("n_taken"),
                 F.count(F.when(~taken, 1)).alias("n_skipped"),
                 (F.coalesce(F.sum(F.when(taken, F.col("length"))), F.lit(0)) / F.lit(1048576.0)).alias("taken_mb")))
