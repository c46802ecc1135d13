"""URL allow and block rules by a sort-merge range join.

A host is keyed by its labels in reverse (``com.example.www.``), so a rule's host and
all its subdomains form one interval of keys. Urls and rules are dealt into key
ranges and sorted; a sweep over each range keeps a stack of the rules whose interval
is open, which are nested, and tests the paths of these alone.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import row_hash
from inkwell.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ABOVE_ALL = "\U0010ffff"
OUTPUTS = ("host", "path", "rule", "verdict")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case;
    empty for NULL and for urls without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; may be empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


class OpenRules:
    """The stack of rules whose host interval covers the sweep's position."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def close(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def open(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        paths = self.stack[-1][1]
        # Of two rules on one host and path, the blocking one holds.
        paths[path] = max(paths.get(path, ("", "")), (rule, verdict), key=lambda r: r[1])

    def longest(self, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits; of equally long ones, that of the longer host."""
        best: tuple[str | None, str | None] = None, None
        for _, paths in reversed(self.stack):
            fitting = (paths[path[:n]] for n in range(len(path), -1, -1) if path[:n] in paths)
            found = next(fitting, None)
            if found and (best[0] is None or len(found[0]) > len(best[0])):
                best = found
        return best


def _range_starts(urls: DataFrame, ranges: int, per_range: int = 50) -> list[str]:
    """Keys that divide the urls into ranges of about equal size, taken from a
    bounded sample: the rows with the smallest hashes."""
    sample = urls.select("position").orderBy(F.xxhash64("position"), "position").limit(ranges * per_range)
    found = sorted(r.position for r in sample.collect())
    return found[per_range // 2::per_range]


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; input columns of these
    names are replaced. ``rules`` has ``host``, ``path`` and ``verdict``.

    A rule fits its host and all subdomains if the url's path starts with the rule's.
    The longest fitting rule gives the verdict and is named as host and path; urls
    without one get NULL and ``default``. NULL urls have an empty host and path. Rules
    with a NULL host or path are ignored. Of two rules on one host and path, ``block`` wins.
    """
    spark = pages.sparkSession
    ship_package(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The hash spreads the urls of one host over several ranges if it has many.
    urls = (pages.select(F.struct(*[F.col(c) for c in pages.columns if c not in OUTPUTS]).alias("row"),
                         url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), F.hex(row_hash(pages)).alias("salt"))
            .withColumn("key", host_key(F.col("host"))).withColumn("position", F.concat("key", "salt")).drop("salt"))
    starts = _range_starts(urls, ranges)

    @F.arrow_udf("int")
    def range_of(positions: pa.Array) -> pa.Array:
        return pa.array([bisect_right(starts, p) for p in positions.to_pylist()], pa.int32())

    rules = (rules.where("host is not null and path is not null")
             .select("host", "path", F.col("verdict").alias("rule_verdict"), host_key(F.col("host")).alias("key"))
             .withColumn("range", F.explode(F.sequence(range_of("key"), range_of(F.concat("key", F.lit(ABOVE_ALL)))))))
    events = (urls.withColumn("range", range_of("position")).drop("position")
              .unionByName(rules, allowMissingColumns=True)
              .repartition(ranges, "range").sortWithinPartitions("range", "key", F.col("rule_verdict").isNull()))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, active = None, OpenRules()
        for batch in batches:
            at, found = [], []
            columns = (batch.column(c).to_pylist() for c in ("range", "key", "host", "path", "rule_verdict"))
            for i, (part, key, host, path, verdict) in enumerate(zip(*columns)):
                if part != here:
                    here, active = part, OpenRules()
                active.close(key)
                if verdict is not None:
                    active.open(key, path, host + path, verdict)
                else:
                    at.append(i)
                    found.append(active.longest(path))
            urls = batch.take(pa.array(at, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [urls.column("row"), urls.column("host"), urls.column("path"),
                 pa.array([r for r, _ in found], pa.string()), pa.array([v or default for _, v in found], pa.string())],
                ["row", *OUTPUTS])

    schema = urls.select("row", "host", "path").schema.add("rule", "string").add("verdict", "string")
    return events.mapInArrow(sweep, schema).select("row.*", *OUTPUTS)
