"""Inactivity alerts as a checkpointed stream.

The stream keeps a table of silences (gaps between consecutive receipts longer
than the timeout), upserted after every micro-batch. A receipt that arrives late,
however late, revises the silence it falls in; repeats and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.streaming.processors import SilenceTracker
from rivulet.streaming.runner import run_stream
from rivulet.streaming.upsert import read_latest, upsert_batch

CHANGES = "worker string, silent_from_us long, resumed_at_us long, holds boolean"


def run_silence_alerts(heartbeats: DataFrame, checkpoint: str, table: str, timeout_s: float = 10) -> None:
    """Run the alert stream over ``heartbeats`` (a streaming DataFrame)."""
    receipts = heartbeats.select("worker", F.unix_micros("received_at").alias("received_us"))
    changes = receipts.groupBy("worker").transformWithStateInPandas(SilenceTracker(round(timeout_s * 1_000_000)), CHANGES, "Append", "None")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, table, ["worker", "silent_from_us"])

    run_stream(changes, checkpoint, foreach_batch=upsert)


def silence_alerts(spark: SparkSession, table: str, timeout_s: float = 10) -> DataFrame:
    """All silences so far, and each worker's last receipt when the greatest receipt
    of all workers exceeds it by more than the timeout (``resumed_at`` null)."""
    timeout_us = F.lit(round(timeout_s * 1_000_000))
    rows = read_latest(spark, table, CHANGES)
    if rows is None:
        rows = spark.createDataFrame([], CHANGES)
    last = rows.where("silent_from_us is null").select("worker", F.col("resumed_at_us").alias("silent_from_us"))
    newest = last.select(F.max("silent_from_us")).scalar()
    silent = last.where(newest - F.col("silent_from_us") > timeout_us).withColumn("resumed_at_us", F.lit(None).cast("long"))
    closed = rows.where("silent_from_us is not null and holds").select(silent.columns)
    return closed.union(silent).select(
        "worker",
        F.timestamp_micros("silent_from_us").alias("silent_from"),
        F.timestamp_micros(F.col("silent_from_us") + timeout_us).alias("alert_at"),
        F.timestamp_micros("resumed_at_us").alias("resumed_at"),
    )
