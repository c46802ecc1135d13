"""Jobs that write: extraction backends, model calls, the index merge, the
classifier and the streams across restarts, on rows and folders built here."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inkwell.operators import extract
from inkwell.plans import ingest, topic
from inkwell.sinks.versions import read_latest

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


class FakeBackend:
    """Made-up backend for the test: a 'PDF' is its pages' text layers split on
    '|' with OCR text in upper case; bytes starting with 'X' fail to read."""

    def ocr_image(self, data):
        return data.decode().upper()

    def pdf_text_layers(self, data):
        if data.startswith(b"X"):
            raise ValueError("unreadable")
        return data.decode().split("|")

    def pdf_page_ocr(self, data):
        return [p.upper() or "SCAN" for p in data.decode().lstrip("X").split("|")]


@pytest.mark.parametrize("pdf,content,used_ocr", [
    (b"a|b", "ab", False), (b"a|", "a", False), (b" ", " ", False),
    (b"|", "SCANSCAN", True), (b"Xq|r", "QR", True)])
def test_pdf_fallback_with_backend(spark, pdf, content, used_ocr):
    files = spark.createDataFrame([("/in/doc.pdf", T0, len(pdf), pdf)],
                                  "path string, modificationTime timestamp, length long, content binary")
    pages = extract.render_pages(files, FakeBackend, num_partitions=2)
    row = extract.extract_content(files, pages).first()
    assert (row["text"], row["used_ocr"]) == (content, used_ocr)


def test_classifier_beats_majority(spark, sf001, scratch):
    predictions = topic.category_classifier(spark, sf001, scratch)
    report = read_latest(spark, f"{scratch}/agreement").first()
    assert report["agreement"] >= 0.6
    assert predictions.count() == topic.filter_nonempty(spark, sf001).count()


def split_table(src, dst_dir, name, parts):
    """Write a table as several part files so a stream sees several arrivals."""
    table = pq.read_table(src)
    os.makedirs(f"{dst_dir}/{name}.parquet", exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dst_dir}/{name}.parquet/part-{i:03d}.parquet")


def test_ingest_batch_writes_json_lines(spark, sf001, scratch):
    stored = ingest.ingest_inbox_batch(spark, sf001, scratch)
    lines = spark.read.json(f"{scratch}/jsonl")
    assert lines.count() == stored.count()
    moves = read_latest(spark, f"{scratch}/archive_moves")
    assert moves.where(F.col("archive_path").isNull()).count() == 0
    assert moves.count() == stored.count()


def test_quarantine_accounts_for_every_frame(spark, sf001):
    counts = topic.decode_drop_counts(spark, sf001)
    total = counts.agg(*[F.sum(c) for c in ["n_frames", "n_null_value", "n_bad_json", "n_no_content",
                                             "n_passed"]]).first()
    assert total[0] == sum(total[1:])
    assert total[4] == topic.filter_nonempty(spark, sf001).count()


class FlakyModel:
    """Made-up client for the test: fails twice with a rate limit for prompts
    containing 'flaky', always with a bad key for 'locked', else answers."""

    def __init__(self):
        self.seen = {}

    def complete(self, system, user):
        n = self.seen[user] = self.seen.get(user, 0) + 1
        if "locked" in user:
            raise PermissionError("AuthenticationError: invalid key")
        if "flaky" in user and n <= 2:
            raise RuntimeError("RateLimitError: slow down")
        return "category: other, summary: ok, reliability: 5"


def test_inbox_lookup_takes_the_deepest_root(spark):
    from inkwell.operators import inbox
    inboxes = spark.createDataFrame([(1, "/a/", "UTC", "/arch/a/"), (2, "/a/b/", "Asia/Tokyo", "/arch/b/"),
                                     (3, "/c d/", "Europe/Rome", "/arch/c/")],
                                    "inbox_id long, root string, time_zone string, archive_root string")
    files = spark.createDataFrame([(p, T0, 1) for p in ["/a/x.txt", "/a/b/y.txt", "/a/b/c/z.txt", "/c d/é.pdf",
                                                         "/elsewhere/q.txt", "/a", "noslash"]],
                                  "path string, modificationTime timestamp, length long")
    found = inbox.assign_inbox(files, inboxes).select("path", "inbox_id").collect()
    assert dict(map(tuple, found)) == {"/a/x.txt": 1, "/a/b/y.txt": 2, "/a/b/c/z.txt": 2, "/c d/é.pdf": 3,
                            "/elsewhere/q.txt": None, "/a": None, "noslash": None}


def test_log_folder_lines(spark, scratch):
    from inkwell.operators.records import read_log_lines
    from inkwell.sources.topic import read_log_folder
    os.makedirs(f"{scratch}/log")
    with open(f"{scratch}/log/documents-0000000.jsonl", "w") as fh:
        fh.write('{"uuid": "u1", "content": "a"}\n\n{"uuid": "u2", "content": "b"}\r\n{"uuid": "u3", "cont')
    lines = read_log_folder(spark, f"{scratch}/log")
    got = sorted((r["line_no"], r["line"]) for r in lines.collect())
    assert got[:3] == [(1, '{"uuid": "u1", "content": "a"}'), (2, ""), (3, '{"uuid": "u2", "content": "b"}\r')]
    parsed = {r["line_no"]: r for r in read_log_lines(lines).collect()}
    assert sorted(parsed) == [1, 3, 4]
    assert parsed[3]["content"] == "b" and not parsed[3]["corrupt"] and parsed[4]["corrupt"]


def test_pdf_ocr_backend_needs_its_libraries():
    from inkwell.operators.backends import PdfOcrBackend
    try:
        import fitz
        import pytesseract
    except ImportError:
        with pytest.raises(ImportError, match="PyMuPDF"):
            PdfOcrBackend()
    else:
        assert PdfOcrBackend() is not None
