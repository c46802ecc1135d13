"""Watched folders: which inbox a file belongs to, what a folder scan takes or skips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.files import file_name

FILE_KEY = ["path", "modificationTime"]

_INBOX_COLS = ["inbox_id", "root", "time_zone", "archive_root"]


def distinct_files(listing: DataFrame) -> DataFrame:
    """One row per file version: listing rows equal in path and time are copies."""
    return listing.dropDuplicates(FILE_KEY)


def _dir_prefixes(path: Column) -> Column:
    """Every folder prefix of the path ending in '/', deepest first."""
    depth = F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
    return F.when(depth > 0, F.transform(F.sequence(depth, F.lit(1), F.lit(-1)),
                                         lambda k: F.concat(F.call_function("substring_index", path, F.lit("/"), k),
                                                                   F.lit("/")))
                  ).otherwise(F.array().cast("array<string>"))


def unique_roots(inboxes: DataFrame) -> DataFrame:
    """One inbox per root, the one with the smallest id."""
    return (inboxes.where(F.col("root").isNotNull()).groupBy("root")
            .agg(F.min(F.struct("inbox_id", "time_zone", "archive_root")).alias("_inbox"))
            .select("_inbox.inbox_id", "root", "_inbox.time_zone", "_inbox.archive_root"))


def assign_inbox(files: DataFrame, inboxes: DataFrame) -> DataFrame:
    """Add inbox_id, root, time_zone and archive_root of the inbox whose root starts
    the path (the deepest one if roots nest); NULLs when no root does.

    Roots end in '/', so a root that starts a path equals one of the path's folder
    prefixes: the lookup is an equality join, never a scan of all inboxes. It
    aggregates, so streams use :func:`join_own_folder` instead.
    """
    found = (files.select("path").distinct().select("path", F.explode(_dir_prefixes(F.col("path"))).alias("root"))
             .join(unique_roots(inboxes), "root")
             .groupBy("path").agg(F.max_by(F.struct(*_INBOX_COLS), F.length("root")).alias("_inbox")))
    return (files.join(found, "path", "left")
            .select(*[files[c] for c in files.columns], *[F.col(f"_inbox.{c}").alias(c) for c in _INBOX_COLS]))


def join_own_folder(files: DataFrame, inboxes: DataFrame, how: str = "inner") -> DataFrame:
    """The inbox columns of files that lie directly in an inbox root: one equality join
    on the file's folder, for batches and streams and any number of inboxes."""
    folder = F.substr(F.col("path"), F.lit(1), F.length("path") - F.length(file_name(F.col("path"))))
    roots = unique_roots(inboxes).select(F.struct(*_INBOX_COLS).alias("_inbox"), F.col("root").alias("_folder"))
    return (files.withColumn("_folder", folder).join(roots, "_folder", how)
            .select(*files.columns, *[F.col(f"_inbox.{c}").alias(c) for c in _INBOX_COLS]))


def taken_files(listing: DataFrame, inboxes: DataFrame) -> DataFrame:
    """Listing rows that a scan takes: directly in an inbox root, not hidden, not empty."""
    name = file_name(F.col("path"))
    visible = listing.where(~name.startswith(".") & ~name.startswith("_") & (F.col("length") > 0))
    return join_own_folder(visible, inboxes)


def scan_skip_reason(path: Column, root: Column, length: Column) -> Column:
    """Why a folder scan skips a file, NULL when it takes it: 'outside' (no inbox
    root starts the path), 'subfolder', 'hidden' (name starts with '.' or '_'),
    'empty' (zero bytes). The first that applies wins."""
    rest = F.substr(path, F.length(root) + 1, F.lit(2147483647))
    name = file_name(path)
    return (F.when(root.isNull(), "outside")
            .when(rest.contains("/"), "subfolder")
            .when(name.startswith(".") | name.startswith("_"), "hidden")
            .when(length <= 0, "empty"))


def classify_scan(listing: DataFrame, inboxes: DataFrame) -> DataFrame:
    """Listing rows with their inbox and the scan's skip reason. Both depend on the
    row alone, so they are computed before any shuffle."""
    files = assign_inbox(listing, inboxes)
    return files.withColumn("skip_reason", scan_skip_reason(F.col("path"), F.col("root"), F.col("length")))


def scan_files(listing: DataFrame, inboxes: DataFrame) -> DataFrame:
    """Files a batch scan of the watched folders takes: directly inside an inbox
    root, not hidden, not empty; one row per file version. Skipped rows are
    dropped before the de-duplication shuffle. Keeps every listing column plus
    the inbox columns."""
    return distinct_files(taken_files(listing, inboxes))


def skipped_files(listing: DataFrame, inboxes: DataFrame) -> DataFrame:
    """Files the scan silently skips, with the reason."""
    skipped = (classify_scan(listing, inboxes).where(F.col("skip_reason").isNotNull())
               .select(*FILE_KEY, F.col("skip_reason").alias("reason")))
    return skipped.dropDuplicates(FILE_KEY)


def redropped_names(listing: DataFrame) -> DataFrame:
    """Paths listed with more than one distinct modification time."""
    return (listing.groupBy("path")
            .agg(F.count_distinct("modificationTime").alias("n_versions"),
                 F.min("modificationTime").alias("first_seen"),
                 F.max("modificationTime").alias("last_seen"))
            .where(F.col("n_versions") > 1))
