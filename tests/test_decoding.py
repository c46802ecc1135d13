"""Decoding of JSON texts that are odd or broken on purpose; all are made up for the test."""

import pytest

from inkwell.operators.records import decode_frames, quarantine_frames

KEPT = {
    '{"content":"x"}': "x",
    '{"content":{"a":1},"x":1,"x":2}': None,
    '{"content":[1,{"b":1.50}]}': None,
    '{"content":"{\\"a\\":1}"}': '{"a":1}',
    '{"content":1e3}': "1e3",
    '{"content":1.10,"uuid":"a 1.10"}': "1.10",
    '{"content":-0}': "-0",
    '{"content":true}': "true",
    '{"content":"it\'s {1.50} \\" 2"}': 'it\'s {1.50} " 2',
    '{"content":"a","file_size_mb":"1"}': "a",
    ' \n{"content":"a"}\n ': "a",
    "{}": None,
}
BROKEN = ['{"content":"a\tb"}', '{"content":"a"} {"content":"b"}', '{"content":"a"}x', '{"content":"a"', '[{"content":"a"}]',
          "{'content':'a'}", '"x"', "", '{"content":"a","x":NaN}', '{"content":01}', '{content:"a"}', '{"a":1,}']


@pytest.fixture
def frames(spark):
    texts = [*KEPT, *BROKEN]
    return spark.createDataFrame([(0, n, t.encode()) for n, t in enumerate(texts)], "partition int, offset long, value binary")


def test_members_keep_their_text_and_mistyped_ones_are_null(frames):
    assert {r.value_text: r.content for r in decode_frames(frames).collect() if r._valid} == KEPT


def test_broken_texts_are_set_aside_as_such(frames):
    assert {r.value for r in quarantine_frames(frames).collect() if r.reason == "bad_json"} == set(BROKEN)
