"""Long documents for a model with short requests: summarize pieces until the rest fits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.session import fresh_dir


def stand_in_summaries(pieces: DataFrame) -> DataFrame:
    """Offline stand-in for a summarizing model: a text's first 600 characters."""
    return pieces.withColumn("summary", F.substring("piece", 1, 600))


def condense(documents: DataFrame, summarize: Callable[[DataFrame], DataFrame] = stand_in_summaries,
             max_chars: int = 2300) -> DataFrame:
    """(id, text) rows with each text brought to ``max_chars`` characters at most, and
    ``n_pieces``, the number of pieces that were summarized for it.

    A longer text is cut into pieces of ``max_chars``; their summaries, in order and one a line,
    are its new text, which is cut again while it is too long. ``summarize`` gets rows of (id,
    piece_no, piece) and adds ``summary``. Pieces are rows, so many tasks share a long document.
    Each pass is stored: no piece is sent twice, and texts that fit are left behind. ``id``
    must be unique. Raises when summaries do not make a text shorter, or one is missing.
    """
    spark = documents.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "condensed")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    texts = stored(documents.select("id", "text", F.lit(0).cast("long").alias("n_pieces")))
    too_long = F.length("text") > max_chars
    done = texts.where(~too_long)
    while texts.where(too_long).limit(1).count():
        waiting = texts.where(too_long)
        cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{max_chars}}}"), F.lit(0))
        pieces = waiting.select("id", F.posexplode(cut).alias("piece_no", "piece")).repartition("id", "piece_no")
        summaries = stored(summarize(pieces).select("id", "piece_no", "summary"))
        lines = F.array_sort(F.collect_list(F.struct("piece_no", "summary")))
        joined = summaries.groupBy("id").agg(
            F.array_join(F.transform(lines, lambda line: line["summary"]), "\n").alias("text"),
            F.count("*").alias("n_new"), F.count_if(F.col("summary").isNull()).alias("n_missing"))
        before = waiting.select("id", "n_pieces", F.length("text").alias("n_before"))
        passed = stored(joined.join(before, "id"))
        if passed.where((F.col("n_missing") > 0) | (F.length("text") >= F.col("n_before"))).limit(1).count():
            raise ValueError("a piece has no summary, or the summaries are no shorter than their text")
        texts = passed.select("id", "text", (F.col("n_pieces") + F.col("n_new")).alias("n_pieces"))
        done = done.unionByName(texts.where(~too_long))
    return done
