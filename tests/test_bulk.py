"""Bulk labelling: request files keep their limits, and every document gets its answer."""

import glob
import hashlib
import json
import os
from collections import defaultdict

import pytest

from inkwell.operators import bulk
from inkwell.plans import topic
from inkwell.schemas import CATEGORIES


def check_files(sizes, file_of, limit):
    held = defaultdict(list)
    for request, number in file_of.items():
        held[number].append(sizes[request])
    assert all(sum(file) <= limit or len(file) == 1 for file in held.values())
    assert len(held) <= 2 * sum(sizes.values()) / limit + 1


@pytest.mark.parametrize("lengths", [[1] * 300, [50, 51, 100, 101, 5000] * 40, [49, 50] * 100, [7], [0], []])
def test_files_keep_their_limits(spark, lengths):
    sizes = {hashlib.md5(str(i).encode()).hexdigest(): n for i, n in enumerate(lengths)}
    rows = spark.createDataFrame(list(sizes.items()), "request_id string, size long")
    file_of = {r["request_id"]: r["file_no"] for r in bulk.request_files(rows, 100).collect()}
    assert file_of.keys() == sizes.keys()
    check_files(sizes, file_of, 100)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_each_prompt_is_asked_once_and_answers_every_document(spark, data_root, scratch, tables):
    folder = os.path.join(data_root, tables)
    asked = []

    def service(requests, answers_dir):
        for path in requests.inputFiles():
            with open(path.removeprefix("file://"), encoding="utf-8") as lines:
                asked.append([json.loads(line) for line in lines])
        bulk.stand_in_service(requests.orderBy("message"), answers_dir)

    labels = topic.bulk_label_backlog(spark, folder, out_dir=scratch, service=service).collect()
    documents = spark.read.parquet(*glob.glob(f"{scratch}/documents/v=*")).collect()
    messages = {hashlib.md5(d["message"].encode()).hexdigest(): d["message"] for d in documents}

    sent = [request for file in asked for request in file]
    assert len(sent) == len(messages) and {r["request_id"]: r["message"] for r in sent} == messages
    check_files({k: len(v.encode()) for k, v in messages.items()},
                {r["request_id"]: i for i, file in enumerate(asked) for r in file}, 200_000)

    def expected(d):
        request = hashlib.md5(d["message"].encode()).hexdigest()
        h = int(request[:8], 16)
        given = ("error", "error", -1) if h % 41 == 0 else (CATEGORIES[h % 7], request, h % 10 + 1)
        return str((d["partition"], d["offset"], d["uuid"], request, *given))

    assert sorted(str((r["partition"], r["offset"], r["uuid"], r["request_id"], r["category"], r["summary"],
                       r["reliability"])) for r in labels) == sorted(map(expected, documents))
