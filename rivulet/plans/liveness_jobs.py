"""Jobs over heartbeat receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import liveness
from rivulet.session import scratch_path
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.liveness_jobs import run_silence_alerts, silence_alerts
from rivulet.streaming.runner import run_stream
from rivulet.streaming.upsert import read_latest, upsert_batch

# Check instants for the reports below: every 15 minutes across the data.
CHECK_EVERY_S = 900


def heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "heartbeats")


def worker_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest receipt per worker, kept current by a streaming aggregation that
    upserts its changed workers into a table after each micro-batch."""
    root = scratch_path(spark, "last_seen")
    table = f"{root}/table"
    latest = (
        stream_table(spark, data_dir, "heartbeats")
        .groupBy("worker")
        .agg(F.max("received_at").alias("last_seen"))
    )

    def upsert(changes: DataFrame, batch_id: int) -> None:
        upsert_batch(changes, batch_id, table, ["worker"])

    run_stream(latest, f"{root}/checkpoint", output_mode="update", foreach_batch=upsert)
    return read_latest(spark, table).select(
        "worker", "last_seen", liveness.utc_text(F.col("last_seen")).alias("last_seen_text")
    )


def inactive_workers(spark: SparkSession, data_dir: str, timeout_s: float = 10, checks: DataFrame | None = None) -> DataFrame:
    """Workers silent for strictly more than the timeout at each check instant."""
    hb = heartbeats(spark, data_dir)
    checks = checks if checks is not None else liveness.check_grid(hb, CHECK_EVERY_S)
    return liveness.inactive_at(hb, checks, timeout_s)


def inactivity_alerts(spark: SparkSession, data_dir: str, timeout_s: float = 10) -> DataFrame:
    """One alert per silence longer than the timeout, from a checkpointed stream
    whose table late receipts still revise."""
    root = scratch_path(spark, "silences")
    run_silence_alerts(stream_table(spark, data_dir, "heartbeats"), f"{root}/checkpoint", f"{root}/table", timeout_s)
    return silence_alerts(spark, f"{root}/table", timeout_s)


def inactivity_alerts_batch(spark: SparkSession, data_dir: str, timeout_s: float = 10) -> DataFrame:
    """The same silences computed from the whole table in one batch job."""
    return liveness.silences(heartbeats(spark, data_dir), timeout_s)


def worker_availability_daily(spark: SparkSession, data_dir: str, timeout_s: float = 10) -> DataFrame:
    """How long each worker was active and inactive on each UTC day."""
    return liveness.daily_availability(heartbeats(spark, data_dir), timeout_s)


def heartbeat_gaps(spark: SparkSession, data_dir: str, timeout_s: float = 10) -> DataFrame:
    """Per-worker rhythm: beats, first/last receipt, longest gap, silences."""
    return liveness.gap_summary(heartbeats(spark, data_dir), timeout_s)


def active_worker_series(spark: SparkSession, data_dir: str, timeout_s: float = 10, checks: DataFrame | None = None) -> DataFrame:
    """Active and inactive known workers at each check instant."""
    hb = heartbeats(spark, data_dir)
    checks = checks if checks is not None else liveness.check_grid(hb, CHECK_EVERY_S)
    return liveness.activity_series(hb, checks, timeout_s)


def approx_heartbeat_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of each worker's gaps."""
    return liveness.gap_quantiles(heartbeats(spark, data_dir))
