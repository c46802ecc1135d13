"""Long texts are summarized in pieces, compared with a plain loop."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from inkwell.operators.long_texts import condense
from inkwell.plans import topic
from inkwell.schemas import CATEGORIES


def shortened(text, limit, summary):
    n = 0
    while len(text) > limit:
        pieces = [text[i:i + limit] for i in range(0, len(text), limit)]
        n += len(pieces)
        text = "\n".join(piece[:summary] for piece in pieces)
    return text, n


def test_condensed_texts(spark):
    texts = ["", "short", "x" * 20, "x" * 21, "à\n😀b" * 500, "\r\n " * 40, "long " * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = condense(rows, lambda pieces: pieces.withColumn("summary", F.substring("piece", 1, 5)), max_chars=20)
    assert {r["id"]: (r["text"], r["n_pieces"]) for r in found.collect()} == {
        i: shortened(text, 20, 5) for i, text in enumerate(texts)}
    with pytest.raises(ValueError, match="no shorter"):
        condense(rows, lambda pieces: pieces.withColumn("summary", F.col("piece")), max_chars=20)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_labels_from_whole_texts(spark, data_root, tables):
    folder = os.path.join(data_root, tables)

    def expected(r):
        text, n = shortened(r["content"], 2300, 600)
        name = "None" if r["file_name"] is None else r["file_name"]
        h = int(hashlib.md5(f"filename: {name}\ncontent: {text}".encode()).hexdigest()[:8], 16)
        return str((r["uuid"], r["file_name"], CATEGORIES[h % 7], text[:600], h % 10 + 1, n + 1))

    found = topic.label_long_documents(spark, folder).drop("partition", "offset").collect()
    assert sorted(str(tuple(r)) for r in found) == sorted(
        expected(r) for r in topic.filter_nonempty(spark, folder).collect())
