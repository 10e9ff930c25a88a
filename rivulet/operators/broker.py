"""Decoding, quarantine and de-duplication of broker records.

A broker record is identified by its position (topic, partition, offset);
redelivered copies repeat a position with identical content. Decoding reads the
key and value payloads as JSON through the variant type, entirely in native
expressions, and tags each unusable record with the first reason that applies:

* ``null_value``   - the value is null (a tombstone)
* ``bad_json``     - the value is not UTF-8 text holding one JSON object
* ``weight_range`` - the top-level weight is an integer outside 32 bits
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.json_values import (
    accept_repeated_names,
    kind,
    lenient_long,
    node_integer,
    node_text,
    object_fields,
    utf8_text,
)

POSITION = ["topic", "partition", "offset"]
DECODED_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "ts",
    "key_station",
    "weight",
    "station",
    "unit",
    "seq",
]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "reason", "value"]


VALUE_FIELDS = ["weight", "station", "unit", "seq"]


def decode_records(records: DataFrame, weight_type: str = "int") -> DataFrame:
    """Decode every record, keeping unusable ones with a ``reason``. A weight that
    ``weight_type`` (``int`` or ``bigint``) can't hold makes a record unusable.

    Output: the decoded columns, ``reason`` (null for usable records) and
    ``value`` (the raw payload, kept only for unusable records so a following
    shuffle does not carry payloads of good records). Each payload is parsed
    once; the wanted fields are read from a struct of small variants. Of a name
    that an object repeats, the last value counts.
    """
    accept_repeated_names(records.sparkSession)
    parsed = records.select(
        *POSITION,
        "ts",
        "value",
        object_fields(utf8_text(F.col("value")), VALUE_FIELDS).alias("_v"),
        object_fields(utf8_text(F.col("key")), ["station"]).alias("_k"),
    )
    nodes = {"w": "_v.weight", "ks": "_k.station", "st": "_v.station", "un": "_v.unit", "sq": "_v.seq"}
    typed = parsed.select(
        *POSITION,
        "ts",
        "value",
        F.col("_v").isNull().alias("_bad_json"),
        *[F.col(path).alias(n) for n, path in nodes.items()],
        *[kind(F.col(path)).alias(f"{n}_kind") for n, path in nodes.items()],
    )
    fields = typed.select(
        *POSITION,
        "ts",
        "value",
        "_bad_json",
        lenient_long(F.col("w"), F.col("w_kind")).alias("_weight"),
        node_text(F.col("ks"), F.col("ks_kind")).alias("key_station"),
        node_text(F.col("st"), F.col("st_kind")).alias("station"),
        node_text(F.col("un"), F.col("un_kind")).alias("unit"),
        node_integer(F.col("sq"), F.col("sq_kind")).alias("seq"),
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_bad_json"), F.lit("bad_json"))
        .when(F.col("_weight").try_cast(weight_type).isNull(), F.lit("weight_range"))
    )
    settled = fields.select(
        *POSITION,
        "ts",
        F.inline(
            F.array(
                F.struct(
                    "key_station",
                    F.col("_weight").alias("weight"),
                    "station",
                    "unit",
                    "seq",
                    reason.alias("reason"),
                    "value",
                )
            )
        ),
    )
    ok = F.col("reason").isNull()
    return settled.select(
        *POSITION,
        "ts",
        *[F.when(ok, F.col(c)).alias(c) for c in ["key_station", "station", "unit", "seq"]],
        F.when(ok, F.col("weight").cast(weight_type)).alias("weight"),
        "reason",
        F.when(~ok, F.col("value")).alias("value"),
    ).select(*DECODED_COLUMNS, "reason", "value")


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies at one position are identical in every column, so any copy serves.
    In a batch this is a hash aggregation over all columns (partial
    de-duplication before the shuffle, no sort); on a stream Spark keeps only
    the seen positions in the state store, so a copy that arrives in a later
    micro-batch or after a restart is dropped.
    """
    if df.isStreaming:
        return df.dropDuplicates(POSITION)
    return df.distinct()


def usable(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def quarantined(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def topic_filter(records: DataFrame, topic: str | None) -> DataFrame:
    """Keep one topic (pushed down to the scan), or all topics when ``topic`` is None."""
    if topic is None:
        return records
    return records.filter(F.col("topic") == F.lit(topic))



# Offsets per block when comparing a record with those before it.
AUDIT_BLOCK = 65536


def delivery_audit(records: DataFrame) -> DataFrame:
    """How each topic partition was delivered: records, redelivered copies,
    missing offsets, records later than an earlier offset's, unusable records.

    The latest time before a record is found in two steps, over blocks of offsets
    and within a block, so a large topic partition spreads over many tasks."""
    group = ["topic", "partition"]
    unusable_here = F.max(F.col("reason").isNotNull())
    positions = decode_records(records).groupBy(*POSITION).agg(
        F.count("*").alias("rows"), F.min("ts").alias("ts"), unusable_here.alias("unusable")
    )
    positions = positions.withColumn("block", F.floor(F.col("offset") / AUDIT_BLOCK))
    before = Window.unboundedPreceding, -1
    blocks = positions.groupBy(*group, "block").agg(F.max("ts").alias("latest"))
    blocks = blocks.select(
        *group, "block", F.max("latest").over(Window.partitionBy(*group).orderBy("block").rowsBetween(*before)).alias("earlier")
    )
    within = F.max("ts").over(Window.partitionBy(*group, "block").orderBy("offset").rowsBetween(*before))
    compared = positions.withColumn("within", within).join(blocks, [*group, "block"])
    lag = (F.unix_micros(F.greatest("within", "earlier")) - F.unix_micros("ts")) / 1e6
    late = F.when(lag > 0, lag)
    return compared.groupBy(*group).agg(
        F.count("*").alias("records"),
        (F.sum("rows") - F.count("*")).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing"),
        F.count(late).alias("late"),
        F.max(late).alias("max_late_seconds"),
        F.count_if("unusable").alias("unusable"),
    )
