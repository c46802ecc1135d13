"""Document records: building them from files, carrying them as JSON, decoding frames.

A record is the six fields of :data:`inkwell.schemas.RECORD`. On the topic a
record travels as one JSON object; decoding parses it against the fixed schema
and drops nothing, so filtering and quarantine can account for every frame.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions.files import document_uuid, file_extension, file_name, file_size_mb
from inkwell.functions.text import strip_ws
from inkwell.functions.timefmt import ctime_text
from inkwell.operators.extract import extract_content
from inkwell.operators.inbox import FILE_KEY
from inkwell.schemas import RECORD, RECORD_FIELDS

FRAME_KEY = ["partition", "offset"]
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
CORRUPT = T.StructField("_corrupt", T.StringType())
# The parser writes numbers with a fraction or exponent, and -0, in its own way.
RESPELLED_NUMBER = r"^-?(\d+\.\d+(E-?\d+)?|0|Infinity)$"
# The next number outside of strings, after whatever precedes it.
BARE_NUMBER = r'\G((?:[^"\d-]|"(?:[^"\\]|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


@cache
def _record_columns() -> list[Column]:
    """Made once, since streams build records in every small batch."""
    return [
        *[F.col(c) for c in FILE_KEY],
        document_uuid(F.col("path"), F.col("modificationTime")).alias("uuid"),
        file_name(F.col("path")).alias("file_name"),
        file_size_mb(F.col("length")).alias("file_size_mb"),
        file_extension(file_name(F.col("path"))).alias("file_extension"),
        F.col("text").alias("content"),
        ctime_text(F.col("modificationTime"), F.col("time_zone")).alias("last_edit"),
        F.col("extract_failed"),
    ]


def build_records(files: DataFrame, pages: DataFrame | None = None,
                  summary: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The six-field record of each file, with path, modificationTime, extract_failed and
    the columns to ``keep``. ``files`` are scanned files with their inbox's time_zone."""
    return extract_content(files, pages, summary).select(*_record_columns(), *keep)


def record_json() -> Column:
    """The record as one JSON object; NULL fields are written as null members."""
    return F.to_json(F.struct(*[F.col(c) for c in RECORD_FIELDS]), {"ignoreNullFields": "false"})


def _stands_alone(text: Column) -> Column:
    """True when nothing but white space follows the object that ``text`` begins with. Most
    texts have their first closing brace at the end; others are counted as an array."""
    ends_at_first = F.locate("}", text) == F.length(F.rtrim(text, F.lit(" \t\n\r")))
    return ends_at_first | F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object."""
    valid = F.from_json(text, "map<string,string>", STRICT).isNotNull() & _stands_alone(text)
    return F.coalesce(valid, F.lit(False))


def parse_records(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` with ``_valid`` (the text is one JSON object) and the six record fields.

    Each text is parsed once. Only where a text field may have come from a number, an object
    or an array is it parsed again: a number keeps its spelling, and the others give NULL."""
    parsed = F.from_json(text, T.StructType([*RECORD, CORRUPT]), {**STRICT, "columnNameOfCorruptRecord": CORRUPT.name})
    # A record is also marked as corrupt when a member has the wrong type.
    whole = (F.col("_record").isNotNull() & F.col(f"_record.{CORRUPT.name}").isNull()) | F.from_json(
        text, "map<string,string>", STRICT).isNotNull()
    rows = rows.withColumn("_record", parsed).withColumn("_valid", F.coalesce(whole & _stands_alone(text), F.lit(False)))

    names = [f.name for f in RECORD if f.dataType == T.StringType()]
    numeric = {n: F.col(f"_record.{n}").rlike(RESPELLED_NUMBER) for n in names}
    nested = {n: F.substring(f"_record.{n}", 1, 1).isin("{", "[") for n in names}

    def again(which: dict[str, Column], source: Column, kind: str) -> Column:
        wanted = reduce(Column.__or__, [F.coalesce(c, F.lit(False)) for c in which.values()])
        return F.when(wanted, F.from_json(source, ", ".join(f"{n} {kind}" for n in names), STRICT))

    rows = (rows.withColumn("_spelled", again(numeric, F.regexp_replace(text, BARE_NUMBER, '$1"$2"'), "string"))
            .withColumn("_objects", again(nested, text, "map<string,string>"))
            .withColumn("_arrays", again(nested, text, "array<string>")))

    def field(name: str) -> Column:
        value = F.col(f"_record.{name}")
        if name in names:
            lost = nested[name] & (F.col(f"_objects.{name}").isNotNull() | F.col(f"_arrays.{name}").isNotNull())
            value = F.when(lost, None).when(numeric[name], F.col(f"_spelled.{name}")).otherwise(value)
        return F.when(F.col("_valid"), value).alias(name)

    return rows.select("*", *[field(n) for n in RECORD_FIELDS]).drop("_record", "_spelled", "_objects", "_arrays")


def decode_frames(frames: DataFrame) -> DataFrame:
    """Frames with their value as text and the six decoded record fields."""
    frames = frames.withColumn("value_text", F.col("value").cast("string")).withColumn("_null_value", F.col("value").isNull())
    return parse_records(frames, F.col("value_text"))


def decode_records(frames: DataFrame) -> DataFrame:
    """One decoded row per frame, none dropped: partition, offset, six fields."""
    return decode_frames(frames).select(*FRAME_KEY, *RECORD_FIELDS)


def has_content() -> Column:
    return F.col("content").isNotNull() & (F.col("content") != "")


def filter_nonempty(records: DataFrame) -> DataFrame:
    """Records whose content is neither NULL nor ''; white space only is kept."""
    return records.where(has_content())


def drop_reason() -> Column:
    """Why the enrichment drops a decoded frame, NULL when it keeps it."""
    return (F.when(F.col("_null_value"), "null_value")
            .when(~F.col("_valid"), "bad_json")
            .when(~has_content(), "no_content"))


def quarantine_frames(frames: DataFrame) -> DataFrame:
    """Every frame the enrichment drops, with the reason and the value text."""
    decoded = decode_frames(frames).withColumn("reason", drop_reason())
    return (decoded.where(F.col("reason").isNotNull())
            .select(*FRAME_KEY, "reason", F.col("value_text").alias("value")))


def drop_counts(frames: DataFrame) -> DataFrame:
    """Per topic partition: frames in total, lost by reason, and passed on."""
    return drop_counts_decoded(decode_frames(frames))


def drop_counts_decoded(decoded: DataFrame) -> DataFrame:
    """:func:`drop_counts` over frames already run through :func:`decode_frames`."""
    reason = drop_reason()

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    decoded = decoded.withColumn("_reason", reason)
    r = F.col("_reason")
    return (decoded.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("n_frames"),
                 n(r == "null_value").alias("n_null_value"),
                 n(r == "bad_json").alias("n_bad_json"),
                 n(r == "no_content").alias("n_no_content"),
                 n(r.isNull()).alias("n_passed")))


def read_log_lines(lines: DataFrame) -> DataFrame:
    """JSON-lines log rows (part_file, line_no, line) as typed records.

    Blank lines give no row; surrounding white space is ignored; a line that is
    not one JSON object gives NULL fields and corrupt true."""
    text = strip_ws(F.col("line"))
    kept = lines.withColumn("_text", text).where(F.col("_text") != "")
    return parse_records(kept, F.col("_text")).select("part_file", "line_no", *RECORD_FIELDS, (~F.col("_valid")).alias("corrupt"))
