"""Text extraction: route each file to its extractor and assemble its text.

PDF and image text comes from a page table, one row per page of a PDF or frame
of an image: ``(path, modificationTime, page_no, layer_text, ocr_text)``. The
page table is either recorded backend output or the result of
:func:`render_pages`, which runs a PDF/OCR backend inside Spark tasks. Pages of
one file are gathered with one shuffle keyed by the file, then sorted by page
number; text files are decoded natively.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions.files import detect_format
from inkwell.functions.text import normalize_newlines
from inkwell.operators.inbox import FILE_KEY
from inkwell.schemas import UNSUPPORTED_CONTENT
from inkwell.session import ship_package


def decode_text_file(content):
    """Strict UTF-8 decoding with normalized line ends; NULL for invalid bytes.
    A leading byte-order mark stays as U+FEFF."""
    return normalize_newlines(F.try_validate_utf8(content.cast("string")))


# Streams extract text in every small batch, so the columns for it are made once.
@cache
def _summary_columns() -> tuple[Column, list[Column]]:
    """A file's sorted pages, and the columns of :func:`page_summary` made from them."""
    pages = F.array_sort(F.array_distinct(F.collect_list(F.struct("page_no", "layer_text", "ocr_text")))).alias("_pages")
    p = F.col("_pages")

    def joined(field: str):
        return F.when(~F.exists(p, lambda x: x[field].isNull()),
                      F.array_join(F.transform(p, lambda x: x[field]), ""))

    return pages, [
        joined("layer_text").alias("pages_layer_text"),
        joined("ocr_text").alias("pages_ocr_text"),
        F.try_element_at(F.filter(p, lambda x: x["page_no"] == 1), F.lit(1))["ocr_text"].alias("first_page_ocr"),
        F.size(p).alias("n_pages"),
        F.size(F.filter(p, lambda x: x["layer_text"] == "")).alias("n_empty_layer_pages"),
    ]


def page_summary(pages: DataFrame) -> DataFrame:
    """Per file: its pages' text layers and OCR texts joined in page order with no
    separator (NULL when any page lacks one), page-1 OCR text, page counts."""
    gathered, columns = _summary_columns()
    return pages.groupBy(*FILE_KEY).agg(gathered).select(*FILE_KEY, *columns)


def attach_pages(files: DataFrame, pages: DataFrame | None = None,
                 summary: DataFrame | None = None) -> DataFrame:
    """Files with their page summary; files without pages get NULL summaries.
    Pass ``summary`` (from :func:`page_summary`) to reuse a stored one."""
    summary = page_summary(pages) if summary is None else summary
    return files.join(summary, FILE_KEY, "left")


def _pdf_joined(field: str):
    """PDF text from joined pages: NULL for a zero-byte file or a failed page,
    '' for a file without pages."""
    return (F.when(F.col("length") == 0, F.lit(None).cast("string"))
            .when(F.col("n_pages").isNull(), F.lit(""))
            .otherwise(F.col(field)))


def pdf_layer_text():
    return _pdf_joined("pages_layer_text")


def pdf_ocr_text():
    return _pdf_joined("pages_ocr_text")


def pdf_uses_ocr():
    """OCR runs only when the whole text layer is NULL or empty: one character of
    layer text, even a space, suppresses it for every page."""
    layer = pdf_layer_text()
    return layer.isNull() | (layer == "")


def pdf_content():
    return F.when(pdf_uses_ocr(), pdf_ocr_text()).otherwise(pdf_layer_text())


def extracted_content():
    """Content by format over a file row with its page summary."""
    fmt = F.col("format")
    return (F.when(fmt == "text", decode_text_file(F.col("content")))
            .when(fmt == "image", F.col("first_page_ocr"))
            .when(fmt == "pdf", pdf_content())
            .when(fmt == "unsupported", F.lit(UNSUPPORTED_CONTENT)))


@cache
def _format() -> Column:
    return detect_format(F.col("path"))


def with_format(files: DataFrame) -> DataFrame:
    return files.withColumn("format", _format())


@cache
def _text_columns() -> list[dict[str, Column]]:
    """The columns that :func:`extract_content` adds, each step from the ones before it."""
    used_ocr = F.when(F.col("format") == "pdf", pdf_uses_ocr()).otherwise(F.col("format") == "image")
    return [{"text": extracted_content()}, {"extract_failed": F.col("text").isNull(), "used_ocr": used_ocr}]


def extract_content(files: DataFrame, pages: DataFrame | None = None,
                    summary: DataFrame | None = None) -> DataFrame:
    """Each file's extracted text. Adds format, text (NULL when extraction failed),
    extract_failed and used_ocr; the file's own columns are kept. One bad file
    only gives its own row a NULL text."""
    joined = attach_pages(with_format(files), pages, summary)
    for columns in _text_columns():
        joined = joined.withColumns(columns)
    return joined


def failure_reason():
    """Why extraction failed: undecodable text, or OCR that was needed and failed."""
    return (F.when(F.col("format") == "text", "invalid_utf8")
            .when(F.col("format").isin("image", "pdf"), "ocr_failed"))


# --- Running a PDF/OCR backend inside Spark tasks ---------------------------

PAGE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("layer_text", T.StringType()),
    T.StructField("ocr_text", T.StringType()),
])


PART_SCHEMA = T.StructType([*PAGE_SCHEMA.fields,
                            T.StructField("format", T.StringType()),
                            T.StructField("layer_pages", T.IntegerType()),
                            T.StructField("part", T.BinaryType())])


def _pdf_parts(backend, data: bytes, pages_per_part: int) -> Iterator[tuple[int, bytes]]:
    """A PDF cut into PDFs of few pages, each with the number of pages before it. It stays
    whole when the backend cannot cut it."""
    try:
        parts = list(backend.split_pdf(data, pages_per_part)) if hasattr(backend, "split_pdf") else []
    except Exception:
        parts = []
    for i, part in enumerate(parts or [data]):
        yield i * pages_per_part, part


def _layers_or_parts(backend, fmt: str, data: bytes, pages_per_part: int) -> Iterator[tuple]:
    """Finished pages where a PDF has a text layer, else the parts that need OCR, as
    (page_no, layer_text, ocr_text, format, layer_pages, part)."""
    if fmt == "image":
        yield 1, None, None, fmt, None, data
        return
    try:
        layers = list(backend.pdf_text_layers(data))
    except Exception:
        layers = None
    if layers and "".join(layers):
        for i, text in enumerate(layers):
            yield i + 1, text, None, None, None, None
        return
    parts = list(_pdf_parts(backend, data, pages_per_part))
    for i, (before, part) in enumerate(parts):
        here = None
        if layers is not None:
            left = max(len(layers) - before, 0)
            here = left if i == len(parts) - 1 else min(left, pages_per_part)
        yield before + 1, None, None, fmt, here, part


def _recognized(backend, first: int, fmt: str, layer_pages: int | None, part: bytes) -> list[tuple]:
    """The pages of one part, as (page_no, layer_text, ocr_text); NULL texts where OCR failed."""
    try:
        texts = [backend.ocr_image(part)] if fmt == "image" else list(backend.pdf_page_ocr(part))
    except Exception:
        if layer_pages is None:
            return [(first, None, None)]
        texts = []
    known = layer_pages or 0
    return [(first + i, "" if i < known else None, texts[i] if i < len(texts) else None)
            for i in range(max(known, len(texts)))]


def render_pages(files: DataFrame, backend_factory: Callable[[], object],
                 num_partitions: int | None = None, pages_per_part: int = 25) -> DataFrame:
    """Page rows for the PDF and image files, computed by a backend in the tasks.

    ``backend_factory`` is a picklable callable that builds the backend once per
    task; the backend offers ``ocr_image(bytes)``, ``pdf_text_layers(bytes)`` and
    ``pdf_page_ocr(bytes)``. OCR of PDF pages runs only when the layer text of
    the whole file is empty or unreadable.

    Text layers are read where the files are. What needs OCR, which takes far longer, is
    then spread over ``num_partitions`` tasks (by default as many as a shuffle has). If
    the backend also offers ``split_pdf(bytes, pages)``, which cuts a PDF into PDFs of so
    many pages, a long scan is cut into parts of ``pages_per_part`` pages, so that many
    tasks share it and none renders all of it.
    """
    spark = files.sparkSession
    ship_package(spark)
    todo = (with_format(files).where(F.col("format").isin("pdf", "image") & (F.col("length") > 0))
            .select(*FILE_KEY, "format", "content"))

    def read_layers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = backend_factory()
        for batch in batches:
            for path, mtime, fmt, data in batch.itertuples(index=False):
                rows = [(path, mtime, *row) for row in _layers_or_parts(backend, fmt, data, pages_per_part)]
                yield pd.DataFrame(rows, columns=PART_SCHEMA.fieldNames()).astype({"layer_pages": "Int32"})

    def recognize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = backend_factory()
        for batch in batches:
            waiting = batch["part"].notna()
            yield batch.loc[~waiting, PAGE_SCHEMA.fieldNames()]
            for row in batch[waiting].itertuples(index=False):
                known = None if pd.isna(row.layer_pages) else int(row.layer_pages)
                pages = _recognized(backend, row.page_no, row.format, known, row.part)
                yield pd.DataFrame([(row.path, row.modificationTime, *page) for page in pages],
                                   columns=PAGE_SCHEMA.fieldNames())

    tasks = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (todo.mapInPandas(read_layers, PART_SCHEMA).repartition(tasks, *FILE_KEY, "page_no")
            .mapInPandas(recognize, PAGE_SCHEMA))
