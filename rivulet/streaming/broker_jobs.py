"""Checkpointed stream jobs over broker records.

The counting pipeline has three streams, each with its own checkpoint:

1. ``decode`` - reads raw records, drops redelivered copies (the seen positions
   live in the state store), decodes the others and appends every distinct record,
   usable or not, with its quarantine ``reason`` to a Parquet table.
2. ``count`` - reads the usable rows of that table keyed by weight and keeps a
   ``count`` value state per weight (each task counts its rows before the
   shuffle), upserting the per-weight totals table after every batch.
3. ``number`` - numbers the same rows per weight in the JVM: each micro-batch
   is split into (weight, topic, partition, offset block) groups so a hot
   weight spreads over many tasks, and offset by the weight's total before the
   batch, kept in its own totals table.

Splitting the stages keeps the counting checkpoint to exactly one keyed state,
lets the quarantine table and the decoded table share one exactly-once writer,
and lets several consumers (counts, totals, merges) reuse one decode.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.broker import POSITION, decode_records, distinct_positions, topic_filter
from rivulet.sources.schemas import BROKER_RECORDS
from rivulet.sources.tables import stream_parquet
from rivulet.operators.running import position_blocks
from rivulet.streaming.keyed_counts import start_keyed_running_count
from rivulet.streaming.processors import CountAndTimes, KeyCounter, partial_counts
from rivulet.streaming.progress import recorded_progress
from rivulet.streaming.runner import await_stream, run_stream, start_stream, task_partitions
from rivulet.streaming.upsert import read_latest, upsert_batch

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key_station", T.StringType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("station", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

DECODED_WITH_STATUS = T.StructType(DECODED_SCHEMA.fields + [T.StructField("status", T.StringType())])

RUNNING_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("running_count", T.LongType()),
    ]
)


@dataclass(frozen=True)
class CountLayout:
    """Folder layout of one counting pipeline below a checkpoint folder."""

    root: str

    @property
    def decode_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/decode"

    @property
    def decoded(self) -> str:
        return f"{self.root}/tables/decoded"

    @property
    def count_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/count"

    @property
    def counts(self) -> str:
        return f"{self.root}/tables/running_count"

    @property
    def number_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/number"

    @property
    def number_totals(self) -> str:
        return f"{self.root}/tables/number_totals"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    @property
    def totals(self) -> str:
        return f"{self.root}/tables/weight_totals"


def decode_stream(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    choose: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> DataFrame:
    """Raw broker records from ``source`` (file or folder), decoded, one row per
    position. ``choose`` may leave out records before they are decoded.

    Decoding follows the shuffle by position, so it spreads over all tasks however
    few files a micro-batch has."""
    records = choose(stream_parquet(spark, source, BROKER_RECORDS, max_files_per_trigger))
    return decode_records(distinct_positions(topic_filter(records, topic).select(*POSITION, "ts", "key", "value")))


def run_decode(
    spark: SparkSession,
    source: str,
    layout: CountLayout,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    choose: Callable[[DataFrame], DataFrame] = lambda records: records,
    query_name: str | None = None,
) -> None:
    """Stage 1: append decoded, de-duplicated records. Usable records land in
    partition ``status=ok``; unusable ones, with raw value and reason, in
    ``status=quarantine`` - the quarantine table. One exactly-once file sink
    writes both, so a batch's rows commit together."""
    decoded = decode_stream(spark, source, topic, max_files_per_trigger, choose)
    status = F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantine"))
    run_stream(
        decoded.withColumn("status", status),
        layout.decode_checkpoint,
        layout.decoded,
        partition_by=["status"],
        query_name=query_name,
    )


def read_quarantine(spark: SparkSession, layout: CountLayout) -> DataFrame:
    """The quarantine table of stage 1: topic, partition, offset, reason, value."""
    table = spark.read.schema(DECODED_WITH_STATUS).parquet(layout.decoded)
    return table.filter(F.col("status") == "quarantine").select("topic", "partition", "offset", "reason", "value")


def usable_decoded_stream(spark: SparkSession, layout: CountLayout, max_files_per_trigger=None) -> DataFrame:
    """The usable rows of stage 1's table, as a stream (whole stage-1 batches)."""
    reader = spark.readStream.schema(DECODED_WITH_STATUS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(layout.decoded).filter(F.col("status") == "ok").drop("status")


# Offsets per block when numbering: a block bounds the rows of one weight
# that a single task numbers within one topic partition.
OFFSET_BLOCK = 65536


def start_count(spark: SparkSession, layout: CountLayout, saved: DataFrame | None = None) -> StreamingQuery:
    """Stage 2: per-weight ``count`` state, with the totals table upserted after
    every micro-batch. The state begins with the counts of ``saved`` (weight,
    count), if given.

    It takes whole stage-1 batches (the decoded table's sink log commits a
    batch's files together); the batch size is bounded at stage 1."""
    counted = (
        partial_counts(usable_decoded_stream(spark, layout), "weight")
        .groupBy("weight")
        .transformWithStateInPandas(
            KeyCounter("weight"),
            T.StructType([T.StructField("weight", T.IntegerType()), T.StructField("count", T.LongType())]),
            "Append",
            "None",
            initialState=None if saved is None else saved.groupBy("weight"),
        )
    )

    def upsert(changes: DataFrame, batch_id: int) -> None:
        upsert_batch(changes, batch_id, layout.totals, ["weight"])

    return start_stream(counted, layout.count_checkpoint, foreach_batch=upsert, shuffle_partitions=task_partitions(spark))


def start_number(spark: SparkSession, layout: CountLayout) -> StreamingQuery:
    """Stage 3: number each weight's records 1..N in position order within
    each micro-batch, continuing across batches (see ``keyed_counts``). Only
    whole stage-1 batches are taken, whose files are unordered among
    themselves, so numbering never splits one."""
    rows = usable_decoded_stream(spark, layout).select("topic", "partition", "offset", "weight")
    return start_keyed_running_count(
        rows,
        ["weight"],
        ["topic", "partition", "offset"],
        position_blocks("offset", OFFSET_BLOCK, prefix=["topic", "partition"]),
        layout.number_checkpoint,
        layout.counts,
        layout.number_totals,
    )


def read_running_counts(spark: SparkSession, layout: CountLayout) -> DataFrame:
    """The numbered rows: topic, partition, offset, weight, running_count."""
    return spark.read.schema(RUNNING_COUNT_SCHEMA).parquet(f"{layout.counts}/batch_id=*")


def run_weight_running_count(
    spark: SparkSession,
    source: str,
    checkpoint_folder: str,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
) -> CountLayout:
    """Entry point: run both stages over ``source`` (a Parquet file or folder of
    broker records) with all checkpoints and tables under ``checkpoint_folder``.
    Calling it again with the same folder resumes without recounting. The figures
    of every micro-batch that took in records are kept below ``layout.progress``."""
    layout = CountLayout(checkpoint_folder.rstrip("/"))
    with recorded_progress(spark, layout.progress) as name:
        run_decode(spark, source, layout, topic, max_files_per_trigger, query_name=name)
    # The count and numbering streams read the same decoded table independently.
    queries = [start_count(spark, layout), start_number(spark, layout)]
    for query in queries:
        await_stream(query)
    return layout


def run_count_and_times(spark: SparkSession, layout: CountLayout, checkpoint: str, sink: str) -> None:
    """A job keeping a value state ``state`` and a list state ``times`` per weight."""
    out_schema = T.StructType(
        [T.StructField("key", T.IntegerType()), T.StructField("value", T.IntegerType())]
    )
    stream = (
        usable_decoded_stream(spark, layout)
        .select("weight", F.unix_millis("ts").alias("ts_ms"))
        .groupBy("weight")
        .transformWithStateInPandas(CountAndTimes("ts_ms"), out_schema, "Append", "None")
    )
    run_stream(stream, checkpoint, sink)


HOURLY_KEYS = ["hour", "station", "unit"]


def run_hourly_weights(
    spark: SparkSession, source: str, checkpoint_folder: str, max_files_per_trigger: int | None = None
) -> str:
    """Total weights per hour of record time, station and unit; returns the
    folder of the upserted table (see ``upsert.read_latest``).

    Records are decoded as for the weight count, with a quarantine table. Each
    hour keeps its running totals in the state, so a record revises its hour
    however late it comes. Calling it again with the same folder resumes."""
    layout = CountLayout(checkpoint_folder.rstrip("/"))
    run_decode(spark, source, layout, max_files_per_trigger=max_files_per_trigger)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    totals = (
        usable_decoded_stream(spark, layout)
        .groupBy(hour.alias("hour"), "station", "unit")
        .agg(F.count("*").alias("readings"), F.sum(F.col("weight").cast("long")).alias("total_weight"))
    )
    table = f"{layout.root}/tables/hourly"

    def upsert(changes: DataFrame, batch_id: int) -> None:
        upsert_batch(changes, batch_id, table, HOURLY_KEYS)

    run_stream(totals, f"{layout.root}/checkpoints/hourly", output_mode="update", foreach_batch=upsert)
    return table


COMPACTED = "topic string, partition int, key binary, latest struct<offset: bigint, ts: timestamp, value: binary>"


def run_compaction(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> None:
    """Keep the record with the greatest offset of each key in its topic partition.

    The stream's state remembers deleted keys too, so a copy of an older record
    that arrives late doesn't bring one back. Records without a key go to
    ``folder/without_key``, once a position. Calling it again resumes."""
    records = stream_parquet(spark, source, BROKER_RECORDS, max_files_per_trigger)
    latest = F.max_by(F.struct("offset", "ts", "value"), "offset").alias("latest")
    changes = records.where("key is not null").groupBy("topic", "partition", "key").agg(latest)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, f"{folder}/table", ["topic", "partition", "key"])

    run_stream(changes, f"{folder}/checkpoint", output_mode="update", foreach_batch=upsert)
    run_stream(distinct_positions(records.where("key is null")), f"{folder}/without_key_checkpoint", f"{folder}/without_key")


def read_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """The keys that have a value: topic, partition, key, offset, ts, value."""
    table = read_latest(spark, f"{folder}/table", COMPACTED)
    if table is None:
        table = spark.createDataFrame([], COMPACTED)
    return table.where("latest.value is not null").select("topic", "partition", "key", "latest.*")
