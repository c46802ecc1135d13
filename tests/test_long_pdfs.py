"""Long scans are read by many tasks. The PDFs are made up: pages are separated by form
feeds, and a page's text is what OCR would find on it."""

import datetime

from pyspark.sql import functions as F

from inkwell.operators.extract import extract_content, render_pages


class WholeScans:
    """Reads scans; cannot cut them. A page ``!`` breaks the OCR, a file ``?`` the text layer."""

    def pdf_text_layers(self, data):
        if data.startswith(b"?"):
            raise ValueError("no layer")
        if data.startswith(b"typed"):
            return data.decode().split("\f")
        return [""] * len(data.split(b"\f"))

    def pdf_page_ocr(self, data):
        pages = data.decode().split("\f")
        if "!" in pages:
            raise ValueError("broken page")
        return pages

    def ocr_image(self, data):
        return data.decode()


class CutScans(WholeScans):
    def split_pdf(self, data, pages):
        if data.startswith(b"?uncut"):
            raise ValueError("cannot be cut")
        whole = data.split(b"\f")
        return [b"\f".join(whole[i:i + pages]) for i in range(0, len(whole), pages)]


def scans(spark):
    long_scan = "\f".join(f"page {i}. " for i in range(5000))
    texts = {"long.pdf": long_scan, "typed.pdf": "typed\fmore", "broken.pdf": "a\fb\fc\f!\fe", "short.pdf": "one",
             "nolayer.pdf": "?a\fb\fc", "uncut.pdf": "?uncut\fb\fc", "photo.png": "sign", "empty.pdf": ""}
    at = datetime.datetime(2024, 1, 1)
    rows = [(f"/in/{name}", at, len(text), bytearray(text.encode())) for name, text in texts.items()]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def test_cut_scans_give_the_text_of_whole_ones(spark):
    files = scans(spark)

    def texts(backend, **settings):
        found = extract_content(files, render_pages(files, backend, **settings))
        return {r["path"]: (r["text"], r["used_ocr"]) for r in found.collect()}

    whole, cut = texts(WholeScans), texts(CutScans, pages_per_part=2, num_partitions=4)
    assert cut == whole
    assert whole["/in/long.pdf"][0] == "".join(f"page {i}. " for i in range(5000))
    assert whole["/in/typed.pdf"] == ("typedmore", False)
    assert whole["/in/broken.pdf"] == (None, True)
    assert whole["/in/uncut.pdf"] == ("?uncutbc", True)


def test_many_tasks_share_a_long_scan(spark):
    long_scan = scans(spark).where(F.col("path").endswith("long.pdf"))
    pages = render_pages(long_scan, CutScans, num_partitions=8)
    shares = [r["count"] for r in pages.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 5000 and len(shares) >= 6 and max(shares) < 2000
