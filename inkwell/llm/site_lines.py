"""Boilerplate lines by their frequency within a site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import broadcast_if_small, stored

BLOCK_TAGS = ("address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|"
              "nav|ol|p|pre|section|table|td|th|title|tr|ul")


def html_lines(html: Column) -> Column:
    """The visible text of a page, one line per block element. As in a browser, a comment,
    script or tag that is never closed takes the rest of the page, so each character is
    read once."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)", " ")
    text = F.regexp_replace(text, r"[\s\u00a0]+", " ")
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*+(?:>|\z)", "\n")
    text = F.regexp_replace(text, r"<[a-zA-Z/!][^>]*+(?:>|\z)", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def drop_site_lines(pages: DataFrame, site: Column, text: Column, max_share: float = 0.2) -> DataFrame:
    """``pages`` with ``site``, ``text`` (the lines that are left), ``lines`` and ``dropped_lines``;
    input columns of these names are replaced.

    A line is dropped from all pages of a site if more than ``max_share`` of them contain
    it, whatever the site's size; a line of a single page stays. Lines are compared without outer blanks, blank
    ones are left out. Pages without a site form one site; repeated rows are pages of
    their own. NULL texts have no lines.
    """
    outputs = ("site", "text", "lines", "dropped_lines")
    columns = [c for c in pages.columns if c not in outputs]
    lines = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.trim(x)), lambda x: x != "")
    split = pages.select(F.struct(*columns).alias("row"), F.coalesce(site, F.lit("")).alias("site"), lines.alias("lines"))
    codes = F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))
    counted = split.select("site", F.explode(codes).alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    totals = split.groupBy("site").agg(F.count("*").alias("pages"))
    # A page holds few lines that a fixed share of its site holds too, so the list of a site
    # is short: its mean number of lines over max_share at most.
    common = (counted.where(F.col("n") > 1).join(totals, "site").where(F.col("n") > F.col("pages") * max_share)
              .groupBy("site").agg(F.collect_list("line").alias("common")))
    common = broadcast_if_small(stored(pages.sparkSession, common, "site-lines"), values=F.size("common") + 1)
    kept = F.filter("lines", lambda x: ~F.array_contains("common", F.xxhash64(x)))
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(kept)
    return (split.join(common, "site", "left").withColumn("kept", kept)
            .select("row.*", "site", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("lines"),
                    (F.size("lines") - F.size("kept")).alias("dropped_lines")))
