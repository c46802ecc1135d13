"""Ingest from real folders: files written here, scanned or watched, extracted,
recorded and archived."""

import json
import os

import pytest
from pyspark.sql import functions as F

from inkwell.operators.inbox import scan_files
from inkwell.plans import folders
from inkwell.plans.folders import ingest_folders, watch_folders
from inkwell.sinks.tables import write_jsonl
from inkwell.sinks.versions import versions
from tests.test_jobs import FakeBackend


def make_inbox(root):
    """Made-up files of every kind the scan meets; the texts are invented."""
    os.makedirs(f"{root}/storage")
    files = {
        "a.txt": b"line one\r\nline two\rend",
        "b.TXT": "﻿caffè al forno".encode("utf-8"),
        "c.txt": "caffè".encode("latin-1"),
        "d.pdf": b"page one|page two",
        "e.png": b"receipt total",
        "f.docx": b"PK\x03\x04",
        ".hidden.txt": b"x",
        "_tmp.txt": b"x",
        "empty.txt": b"",
        "storage/old.txt": b"already archived",
    }
    for name, data in files.items():
        with open(f"{root}/{name}", "wb") as fh:
            fh.write(data)


def inboxes_for(spark, root, archive):
    return spark.createDataFrame([(1, root + "/", "UTC", archive + "/")],
                                 "inbox_id long, root string, time_zone string, archive_root string")


def check(rows):
    by_name = {r["file_name"]: r for r in rows}
    assert set(by_name) == {"a.txt", "b.TXT", "c.txt", "d.pdf", "e.png", "f.docx"}
    assert by_name["a.txt"]["content"] == "line one\nline two\nend"
    assert by_name["b.TXT"]["content"] == "﻿caffè al forno"
    assert by_name["c.txt"]["content"] is None and by_name["c.txt"]["extract_failed"]
    assert by_name["d.pdf"]["content"] == "page onepage two"
    assert by_name["e.png"]["content"] == "RECEIPT TOTAL"
    assert by_name["f.docx"]["content"] == "content-not-classified"
    assert by_name["f.docx"]["file_extension"] == ".docx"


def test_batch_ingest_of_a_folder(spark, scratch):
    root, archive = f"{scratch}/inbox", f"{scratch}/archive"
    make_inbox(root)
    stored = ingest_folders(inboxes_for(spark, root, archive), f"{scratch}/out", FakeBackend)
    check(stored.collect())
    lines = [json.loads(line) for part in os.listdir(f"{scratch}/out/jsonl") if part.endswith(".json")
             for line in open(f"{scratch}/out/jsonl/{part}")]
    assert len(lines) == 6 and all(set(x) == {"uuid", "file_name", "file_size_mb", "file_extension",
                                               "content", "last_edit"} for x in lines)
    assert sorted(os.listdir(archive)) == ["a.txt", "b.TXT", "c.txt", "d.pdf", "e.png", "f.docx"]
    assert sorted(os.listdir(root)) == [".hidden.txt", "_tmp.txt", "empty.txt", "storage"]


def drop(path, data):
    with open(path, "wb") as fh:
        fh.write(data)


def test_a_watched_folder_takes_a_name_again(spark, scratch):
    root, archive, out = f"{scratch}/inbox", f"{scratch}/archive", f"{scratch}/out"
    make_inbox(root)
    inboxes = inboxes_for(spark, root, archive)
    watch_folders(inboxes, out, FakeBackend, passes=1)
    for text in (b"first", b"second", b"third"):
        drop(f"{root}/scan.txt", text)
        watch_folders(inboxes, out, FakeBackend, pause_seconds=0, passes=2)
    rows = spark.read.parquet(*[path for _, path in versions(spark, f"{out}/records")]).collect()
    check([r for r in rows if r["file_name"] != "scan.txt"])
    assert sorted(r["content"] for r in rows if r["file_name"] == "scan.txt") == ["first", "second", "third"]
    archived = [open(f"{d}/scan.txt", "rb").read() for d, _, names in os.walk(archive) if "scan.txt" in names]
    assert sorted(archived) == [b"first", b"second", b"third"]


def test_files_left_by_a_stopped_pass_are_moved_and_not_recorded_again(spark, scratch):
    root, archive, out = f"{scratch}/inbox", f"{scratch}/archive", f"{scratch}/out"
    os.makedirs(root)
    drop(f"{root}/a.txt", b"text")
    inboxes = inboxes_for(spark, root, archive)
    ingest_folders(inboxes, out, move_files=False)
    assert ingest_folders(inboxes, out).count() == 0
    assert os.listdir(root) == [] and os.listdir(archive) == ["a.txt"]


def test_a_file_that_cannot_be_moved_is_recorded_once(spark, scratch):
    root, out = f"{scratch}/inbox", f"{scratch}/out"
    os.makedirs(root)
    drop(f"{root}/a.txt", b"text")
    drop(f"{scratch}/archive", b"a file where the archive folder should be")
    watch_folders(inboxes_for(spark, root, f"{scratch}/archive"), out, pause_seconds=0, passes=4)
    assert os.listdir(root) == ["a.txt"]
    assert spark.read.parquet(*[path for _, path in versions(spark, f"{out}/records")]).count() == 1


@pytest.mark.parametrize("lines_stored", [False, True])
def test_json_lines_of_a_stopped_pass_are_written_once(spark, scratch, monkeypatch, lines_stored):
    def stop(records, path):
        if lines_stored:
            write_jsonl(records, path)
        raise InterruptedError("made up for the test")

    root, out = f"{scratch}/inbox", f"{scratch}/out"
    os.makedirs(root)
    drop(f"{root}/a.txt", b"text")
    inboxes = inboxes_for(spark, root, f"{scratch}/archive")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "write_jsonl", stop)
        ingest_folders(inboxes, out)
    drop(f"{root}/b.txt", b"more")
    ingest_folders(inboxes, out)
    assert sorted(r.file_name for r in spark.read.json(f"{out}/jsonl").collect()) == ["a.txt", "b.txt"]


def test_many_inboxes_and_a_shared_root(spark, scratch):
    os.makedirs(f"{scratch}/real")
    drop(f"{scratch}/real/a.txt", b"text")
    inboxes = spark.range(1, 3000).selectExpr(
        "id as inbox_id", f"if(id > 2990, '{scratch}/real/', concat('/none/', id, '/')) as root",
        "'UTC' as time_zone", f"'{scratch}/archive/' as archive_root")
    listing = spark.createDataFrame([(f"{scratch}/real/a.txt", 4), ("/none/2000/b.txt", 1), ("/none/2000/sub/c.txt", 1)],
                                    "path string, length long").withColumn("modificationTime", F.current_timestamp())
    taken = {r.path.rsplit("/", 1)[1]: r.inbox_id for r in scan_files(listing, inboxes).collect()}
    assert taken == {"a.txt": 2991, "b.txt": 2000}


def test_pdfs_need_a_backend_and_unreadable_ones_are_flagged(spark, scratch):
    class Broken(FakeBackend):
        def pdf_text_layers(self, data):
            raise ValueError("made up for the test")

        pdf_page_ocr = pdf_text_layers

    root = f"{scratch}/inbox"
    os.makedirs(root)
    drop(f"{root}/a.pdf", b"page")
    inboxes = inboxes_for(spark, root, f"{scratch}/archive")
    with pytest.raises(ValueError, match="backend"):
        ingest_folders(inboxes, f"{scratch}/out")
    row = ingest_folders(inboxes, f"{scratch}/out", Broken).first()
    assert row.content is None and row.extract_failed
