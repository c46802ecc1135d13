"""Helpers shared by the operators: stored intermediate tables, checked
broadcasts and bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.session import fresh_dir

# Bytes that separate words: space, tab, line feed, vertical tab, form feed,
# carriage return. ``bytes.split()`` splits on exactly these.
SPACE = " \t\n\x0b\x0c\r"
LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back. This cuts the lineage,
    survives lost executors and gives the planner the table's true size."""
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_values: int = 100_000, values: Column | None = None) -> DataFrame:
    """Hint a broadcast when ``df`` (a stored table) holds at most ``max_values`` rows, or
    ``values`` in all its rows together if they are lists; larger tables are left to a
    shuffled join."""
    held = df.limit(max_values + 1).count() if values is None else df.agg(F.sum(values)).first()[0] or 0
    return F.broadcast(df) if held <= max_values else df


def text_function(prepare: Callable[[], Callable[[list[str | None]], pa.Array]], returns: str, rows: int = 512):
    """A column function over texts that runs in the tasks.

    ``prepare`` is called once per task and gives a function from a list of texts to
    an Arrow array of as many values. It gets ``rows`` texts at a time, so few of
    them are held as Python objects at once."""

    @F.arrow_udf(returns)
    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = prepare()
        for column in columns:
            starts = range(0, max(len(column), 1), rows)
            yield pa.concat_arrays([run(column.slice(start, rows).to_pylist()) for start in starts])

    return apply


def row_hash(df: DataFrame) -> Column:
    """Hash over the columns of a row that can be hashed (all but maps and variants)."""
    return F.xxhash64(*[F.col(c) for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind])
