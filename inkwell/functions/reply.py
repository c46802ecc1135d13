"""Model reply parsing as native column expressions.

The model is asked to answer ``category: <c>, summary: <s>, reliability: <n>``.
The lenient parser cuts a reply by the positions of those markers, whatever the
reply looks like; the strict parser accepts only the exact form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkwell.functions.text import digits_to_int, strip_ws
from inkwell.schemas import CATEGORIES, ERROR_CATEGORY, ERROR_RELIABILITY, ERROR_SUMMARY

CATEGORY_MARKER = "category: "
SUMMARY_MARKER = "summary: "
RELIABILITY_MARKER = "reliability: "


def _find(text: Column, marker: str) -> Column:
    """0-based position of the first occurrence of ``marker``, -1 when absent."""
    return F.instr(text, marker) - 1


def _slice(text: Column, start: Column, end: Column | None) -> Column:
    """``text[start:end]`` with 0-based code-point positions. An end of -1 means
    one character before the end; an end at or before the start gives ''."""
    n = F.length(text)
    stop = n if end is None else F.when(end == -1, n - 1).otherwise(end)
    return F.when(stop > start, F.substr(text, start + 1, stop - start)).otherwise(F.lit(""))


def parse_reply(reply: Column, sep: str = ",") -> Column:
    """Cut a reply into struct(category, summary, reliability) by marker positions.

    ``sep`` is the field separator the prompt asked for: ',' for the pipeline
    layout, ';' for the single-message layout. Markers are case-sensitive and a
    missing marker is not an error. NULL for a NULL reply.
    """
    cat_start = _find(reply, CATEGORY_MARKER) + len(CATEGORY_MARKER)
    cat_end = _find(reply, f"{sep} summary:")
    sum_start = _find(reply, SUMMARY_MARKER) + len(SUMMARY_MARKER)
    sum_end = _find(reply, f"{sep} reliability:")
    rel_start = _find(reply, RELIABILITY_MARKER) + len(RELIABILITY_MARKER)
    parsed = F.struct(
        strip_ws(_slice(reply, cat_start, cat_end)).alias("category"),
        strip_ws(_slice(reply, sum_start, sum_end)).alias("summary"),
        digits_to_int(_slice(reply, rel_start, None)).alias("reliability"),
    )
    return F.when(reply.isNotNull(), parsed)


def error_labels() -> Column:
    """The labels stored for a failed call."""
    return F.struct(F.lit(ERROR_CATEGORY).alias("category"), F.lit(ERROR_SUMMARY).alias("summary"),
                    F.lit(ERROR_RELIABILITY).cast("int").alias("reliability"))


def labels_or_error(reply: Column, sep: str = ",") -> Column:
    """Parsed labels, or the error labels when the call gave no reply."""
    return F.when(reply.isNull(), error_labels()).otherwise(parse_reply(reply, sep))


_STRICT_PREFIX = "^category: (" + "|".join(CATEGORIES) + "), summary: "
_STRICT_RELIABILITY = ", reliability: "


def parse_reply_strict(reply: Column) -> Column:
    """Accept only ``category: C, summary: S, reliability: N`` with C one of the
    seven categories and N an integer 1-10 in ASCII digits, after trimming.

    Returns struct(category, summary, reliability, accepted); rejected replies,
    NULL included, get the error labels.
    """
    text = strip_ws(reply)
    category = F.regexp_extract(text, _STRICT_PREFIX, 1)
    rest = F.substr(text, F.length(category) + 22, F.lit(2147483647))
    cut = F.instr(rest, _STRICT_RELIABILITY)
    summary = strip_ws(F.substr(rest, F.lit(1), cut - 1))
    number_text = F.substr(rest, cut + len(_STRICT_RELIABILITY), F.lit(2147483647))
    number = F.when(number_text.rlike("^[0-9]+$"), number_text.try_cast("int"))
    accepted = (reply.isNotNull() & (category != "") & (cut > 0)
                & number.isNotNull() & number.between(1, 10))
    accepted = F.coalesce(accepted, F.lit(False))
    return F.when(accepted, F.struct(category.alias("category"), summary.alias("summary"),
                                     number.alias("reliability"), F.lit(True).alias("accepted"))
                  ).otherwise(F.struct(F.lit(ERROR_CATEGORY).alias("category"),
                                       F.lit(ERROR_SUMMARY).alias("summary"),
                                       F.lit(ERROR_RELIABILITY).cast("int").alias("reliability"),
                                       F.lit(False).alias("accepted")))
