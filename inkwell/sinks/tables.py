"""Table and JSON-lines writers.

Writing a table and reading it back is how jobs cut lineage: the model is never
called twice for the same rows, and reports read stored rows. Tables are
append-only folders of versions (:mod:`inkwell.sinks.versions`): a rewrite adds
a newer version and never deletes what was there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkwell.schemas import RECORD_FIELDS
from inkwell.sinks.versions import write_version


def write_table(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version of the table at ``table_dir`` and return
    the stored rows."""
    return write_version(df, table_dir, partition_by)


def write_jsonl(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write the six record fields as JSON lines, null fields kept as null members.

    Each run adds immutable part files; nothing already written is truncated.
    """
    (records.select(*RECORD_FIELDS).write.mode(mode)
     .option("ignoreNullFields", "false").json(path))
