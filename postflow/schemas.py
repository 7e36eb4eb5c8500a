"""Explicit schemas of every record the jobs read or write. Nothing is inferred."""

from pyspark.sql import types as T

_FULL_TEXT = T.StructType([T.StructField("full_text", T.StringType())])

# The fields of a raw status that the jobs read. Objects read as STRING stay
# JSON text; `truncated` is text so JSON true and "true" read alike.
STATUS = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("truncated", T.StringType()),
        T.StructField("extended_tweet", _FULL_TEXT),
        T.StructField(
            "retweeted_status",
            T.StructType(
                [
                    T.StructField("extended_tweet", _FULL_TEXT),
                    T.StructField(
                        "quoted_status",
                        T.StructType([T.StructField("extended_tweet", _FULL_TEXT)]),
                    ),
                ]
            ),
        ),
        T.StructField("id", T.LongType()),
        T.StructField("geo", T.StringType()),
        T.StructField("coordinates", T.StringType()),
        T.StructField("place", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    ]
)

# Payload of a message on the tweets topic.
MESSAGE = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("geo", T.StringType()),
        T.StructField("coordinates", T.StringType()),
        T.StructField("place", T.StringType()),
    ]
)

# A registered user on the custchannel topic.
USER = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("name", "address", "phone", "job", "email", "dob", "created_at")
    ]
)

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])

# A topic record in the layout of Spark's Kafka source with headers.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", T.ArrayType(HEADER)),
    ]
)

# One landed line of the streaming API.
FEED_LINE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

EXPORT_LINE = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("raw", T.StringType())])

DELIVERY_REPORT = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value_len", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

OFFSET_COMMIT = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

INDEX_OUTCOME = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

TRACK_KEYWORD = T.StructType(
    [
        T.StructField("keyword_id", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("removed_at", T.TimestampType()),
    ]
)

TABLES = {
    "status_feed": FEED_LINE,
    "topic_log": TOPIC_RECORD,
    "delivery_reports": DELIVERY_REPORT,
    "offset_commits": OFFSET_COMMIT,
    "status_export": EXPORT_LINE,
    "index_outcomes": INDEX_OUTCOME,
    "track_keywords": TRACK_KEYWORD,
}
