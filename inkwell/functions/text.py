"""Text helpers as native column expressions."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prompt content cap, in code points.
PROMPT_MAX_CHARS = 2300

# Unicode white space (Java's (?U)\s) plus the four information separators
# U+001C..U+001F, which Python's str.strip also removes.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, newlines included."""
    return F.regexp_replace(text, _STRIP_PATTERN, "")


def truncate(text: Column, max_chars: int = PROMPT_MAX_CHARS) -> Column:
    """The first ``max_chars`` code points."""
    return F.substring(text, 1, max_chars)


def normalize_newlines(text: Column) -> Column:
    """Turn each CR LF pair and each lone CR into LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def _decimal_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, from the
    Unicode database, so digits of any script count by value."""
    sources, targets = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        value = unicodedata.decimal(chr(cp), None)
        if value is not None:
            sources.append(chr(cp))
            targets.append(str(value))
    return "".join(sources), "".join(targets)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_map()


def digits_to_int(text: Column) -> Column:
    """Integer formed by all decimal digits of the text in order; NULL when there
    are none or the value does not fit in INT. '8/10' gives 810, '-3' gives 3."""
    ascii_digits = F.regexp_replace(F.translate(text, _DIGITS_FROM, _DIGITS_TO), "[^0-9]", "")
    return ascii_digits.try_cast("int")


def reply_to_lines(reply: Column) -> Column:
    """Put each field of a '; '-separated reply on its own line."""
    return F.replace(reply, F.lit("; "), F.lit("\n"))


def _quote_regex(term: str) -> str:
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


_WORD = r"[\p{L}\p{Nd}]"


def text_tokens(text: Column) -> Column:
    """All tokens of a text in lower case, repeats included: its maximal runs of Unicode
    letters and decimal digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_WORD}+"), F.lit(0))


def matched_tokens(lowered_text: Column, terms: list[str]) -> Column:
    """Distinct ``terms`` (lower case) found as whole tokens of the lower-cased
    text, in one regex pass; a token is a maximal run of Unicode letters and
    decimal digits."""
    if not terms:
        return F.array().cast("array<string>")
    alternatives = "|".join(_quote_regex(t.lower()) for t in sorted(set(terms), key=len, reverse=True))
    pattern = f"(?<!{_WORD})({alternatives})(?!{_WORD})"
    return F.array_distinct(F.regexp_extract_all(lowered_text, F.lit(pattern), 1))
