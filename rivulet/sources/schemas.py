"""Declared schemas of the input tables. Readers always pass a schema; nothing
is inferred from data."""

from pyspark.sql import types as T

BROKER_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("ts_type", T.IntegerType(), False),
    ]
)

SOCKET_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("channel", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

FILE_LINES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

HEARTBEATS = T.StructType(
    [
        T.StructField("worker", T.StringType(), False),
        T.StructField("host", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("sent_at", T.TimestampType(), True),
    ]
)

ORDER_EVENTS = T.StructType(
    [
        T.StructField("stream", T.StringType(), False),
        T.StructField("user", T.LongType(), False),
        T.StructField("product", T.StringType(), True),
        T.StructField("amount", T.IntegerType(), True),
        T.StructField("created_at", T.TimestampType(), False),
    ]
)

TRIPLES = T.StructType(
    [
        T.StructField("s", T.StringType(), True),
        T.StructField("p", T.StringType(), False),
        T.StructField("o", T.StringType(), False),
    ]
)

APP_USERS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
    ]
)

JOB_POSTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("company", T.StringType(), True),
    ]
)

ITEM_VERSIONS = T.StructType(
    [
        T.StructField("item_id", T.IntegerType(), False),
        T.StructField("item_name", T.StringType(), True),
        T.StructField("valid_from", T.TimestampType(), False),
    ]
)

EXAMS = T.StructType(
    [
        T.StructField("exam_id", T.LongType(), False),
        T.StructField("exam_name", T.StringType(), True),
    ]
)

TABLES = {
    "broker_records": BROKER_RECORDS,
    "socket_lines": SOCKET_LINES,
    "file_lines": FILE_LINES,
    "heartbeats": HEARTBEATS,
    "order_events": ORDER_EVENTS,
    "triples": TRIPLES,
    "app_users": APP_USERS,
    "job_posts": JOB_POSTS,
    "item_versions": ITEM_VERSIONS,
    "exams": EXAMS,
}

# Schema of the nested word rows held by the JSON and CSV file tables.
WORD_ROW = T.StructType(
    [
        T.StructField(
            "c1",
            T.StructType(
                [
                    T.StructField("word", T.StringType(), True),
                    T.StructField("upper_word", T.StringType(), True),
                ]
            ),
            True,
        ),
        T.StructField("word_len", T.IntegerType(), True),
    ]
)

ACCOUNT_ROW = T.StructType(
    [T.StructField("id", T.IntegerType(), True), T.StructField("name", T.StringType(), True)]
)
