"""Line-first cleaning: judge every line, drop the failures, then reject documents
that lose too much of their text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import SPACE, text_function
from inkwell.session import ship_package

SYMBOLS = "#*$%&|<>"
# Phrases of notices that pages repeat around their text.
BOILERPLATE = re.compile(
    "licensed under|all rights reserved|copyright|terms of (?:use|service)|privacy policy|"
    "cookie policy|accept cookies|enable javascript|subscribe to our|lorem ipsum")
PUNCTUATION = re.compile(r"[.,;:!?…。！？،؟]")
NGRAM = 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words")


def line_fault(line: str, n_words: int) -> str | None:
    """The rule that a line with words breaks, or None.

    ``punctuation``: symbols or doubled exclamation marks on a third of the words, or
    twelve words and more without any mark. ``navigation``: menu items in a row,
    divided by bars or arrows. ``boilerplate``: licence, cookie and similar notices."""
    if n_words >= 4 and (line.count(" | ") + line.count(" > ") + line.count(" » ")) * 4 >= n_words:
        return "navigation"
    if (sum(map(line.count, SYMBOLS)) + line.count("!!")) * 3 > n_words:
        return "punctuation"
    if BOILERPLATE.search(line.lower()):
        return "boilerplate"
    if n_words >= 12 and not PUNCTUATION.search(line):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that the text holds twice or more."""
    count = len(words) - NGRAM + 1
    if count < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for k in range(NGRAM):
        windows = windows * FACTOR + codes[k:k + count]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(words) + 1, np.int64)
    repeated = np.zeros(count, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered[:count] += repeated
    covered[NGRAM:] -= repeated
    return int((np.cumsum(covered) > 0).sum())


def judge_text(text: str | None) -> tuple[str, tuple[int, ...]]:
    """The text without its failing lines, and the measures of the whole text."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    seen, kept, duplicates, lost = set(), [], 0, 0
    for line in text.split("\n"):
        n_words = len(line.encode("utf-8", "replace").split())
        if n_words:
            duplicates += line in seen
            seen.add(line)
            if line_fault(line, n_words):
                lost += n_words
                continue
        kept.append(line)
    return "\n".join(kept), (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
                             duplicates, repeated_words(words), lost)


def clean_lines(docs: DataFrame, text_col: str = "text", max_lost_share: float = 0.5,
                min_words: int = 10, max_repeat_percent: int = 20, with_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``quality``; columns of that name are replaced.

    Its fields: ``text`` (without the failing lines; left out if not ``with_text``),
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and
    ``lost_words`` of the whole text, ``base_failed`` (too few words, or too many of them
    in repeated windows) and ``kept`` (not failed, and at most ``max_lost_share`` of the
    words lie on failing lines). NULL counts as an empty text, which fails.
    """
    ship_package(docs.sparkSession)
    fields = [("text", pa.string())] * with_text + [(name, pa.int64()) for name in MEASURES]

    def judge(texts: list[str | None]) -> pa.Array:
        judged = [judge_text(t) for t in texts]
        counts = np.array([m for _, m in judged], np.int64).reshape(-1, len(MEASURES))
        columns = [pa.array([t for t, _ in judged], pa.string())] * with_text + [pa.array(c) for c in counts.T.copy()]
        return pa.StructArray.from_arrays(columns, fields=[pa.field(*f) for f in fields])

    ddl = ",".join(f"{name}:{'string' if name == 'text' else 'bigint'}" for name, _ in fields)
    judged = docs.withColumn("quality", text_function(lambda: judge, f"struct<{ddl}>")(F.col(text_col)))
    n_words = F.col("quality.n_words")
    failed = (n_words < min_words) | (100 * F.col("quality.n_repeat_words") > max_repeat_percent * n_words)
    kept = ~failed & (F.col("quality.lost_words") <= max_lost_share * n_words)
    return judged.withColumn("quality", F.struct("quality.*", failed.alias("base_failed"), kept.alias("kept")))
