"""Fixed schemas of the record, the enrichment and the enriched row."""

from pyspark.sql import types as T

# The six fields of a document record, in order.
RECORD_FIELDS = ["uuid", "file_name", "file_size_mb", "file_extension", "content", "last_edit"]

RECORD = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_size_mb", T.FloatType()),
    T.StructField("file_extension", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("last_edit", T.StringType()),
])

ENRICHMENT = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("reliability", T.IntegerType()),
])

ENRICHMENT_FIELDS = [f.name for f in ENRICHMENT.fields]

# The enriched row: the record, its enrichment, then the processing time.
ENRICHED_FIELDS = RECORD_FIELDS + ENRICHMENT_FIELDS + ["timestamp"]

# The categories the model is asked to choose from.
CATEGORIES = ["personal", "business", "game", "payment", "recipe", "receipt", "other"]

# Labels stored when a model call fails.
ERROR_CATEGORY = "error"
ERROR_SUMMARY = "error"
ERROR_RELIABILITY = -1

# Text stored for files whose format has no extractor.
UNSUPPORTED_CONTENT = "content-not-classified"

# Default topic that carries the JSON records.
DEFAULT_TOPIC = "docstojson"

# Topic frame columns as a broker source gives them.
FRAME = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
