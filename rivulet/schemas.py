"""Declared schemas of the inputs and outputs.

Every read declares its schema, so an all-integer batch of scores or a
numeric-looking folder name can never change a column's type.
"""

from pyspark.sql import types as T

REVIEW_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

REVIEW_DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
])

REVIEW_ARCHIVE = T.StructType([
    T.StructField("archive_day", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("post_time", T.LongType()),
    T.StructField("processing_time", T.LongType()),
])

LOG_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINES = LOG_LINES

CATEGORY_LISTS = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

URL_HOURLY_STATS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("num_reviews", T.LongType()),
    T.StructField("avg_score", T.DoubleType()),
    T.StructField("date", T.TimestampType()),
])

REGISTRY_FILES = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("written_at", T.TimestampType()),
])

PACKED_SEQUENCES = T.StructType([
    T.StructField("sequence_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("max_tokens", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

PACKED_PIECES = T.StructType([
    T.StructField("piece_id", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("num_tokens", T.LongType()),
])

TABLES = {
    "packed_sequences": PACKED_SEQUENCES,
    "packed_pieces": PACKED_PIECES,
    "registry_files": REGISTRY_FILES,
    "review_messages": REVIEW_MESSAGES,
    "review_deliveries": REVIEW_DELIVERIES,
    "review_archive": REVIEW_ARCHIVE,
    "log_lines": LOG_LINES,
    "text_lines": TEXT_LINES,
    "category_lists": CATEGORY_LISTS,
    "url_hourly_stats": URL_HOURLY_STATS,
}

# Archive rows as written by the streaming archive, with its partition columns.
ARCHIVE_OUTPUT = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("post_time", T.LongType()),
    T.StructField("processing_time", T.LongType()),
    T.StructField("day", T.StringType()),
    T.StructField("hhmm", T.StringType()),
])
