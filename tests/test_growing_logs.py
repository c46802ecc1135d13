"""A log that grows in pieces while its stream stops and starts. The lines are made up for the test."""

import json

from inkwell.sinks.versions import read_batches
from inkwell.sources.growing_logs import follow_logs
from inkwell.streaming.ingest_stream import FRAME_SCHEMA, start_log_shipper


def test_lines_arrive_once_and_whole_wherever_a_write_ends(spark, scratch):
    lines = ['{"content":"caffè"}', "", "not json", '{"content":"caffè"}\r', '{"tap":"other","content":"x"}', '{"content":"unfinished"}']
    data = "\n".join(lines).encode()
    cut = data.index("è".encode()) + 1  # inside a character
    (log := open(f"{scratch}/a.jsonl", "wb", buffering=0)).write(data[:cut])
    for more in (data[cut:50], data[50:], b"", b"\n"):
        log.write(more)
        query = start_log_shipper(follow_logs(spark, scratch, range_bytes=20), f"{scratch}/out", f"{scratch}/checkpoint", echo_rows=0)
        query.processAllAvailable()
        query.stop()
        if more == b"":
            assert read_batches(spark, f"{scratch}/out/topic", FRAME_SCHEMA).count() == 3
    log.close()
    found = read_batches(spark, f"{scratch}/out/topic", FRAME_SCHEMA).orderBy("line_no").collect()
    assert [(r.line_no, r.topic, json.loads(r.value)["content"]) for r in found] == [
        (1, "docstojson", "caffè"), (4, "docstojson", "caffè"), (5, "other", "x"), (6, "docstojson", "unfinished")]
