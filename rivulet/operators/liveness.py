"""Liveness of heartbeat senders: last receipt, silences, inactivity at check
instants, and rhythm summaries.

A worker's receipts are its distinct ``received_at`` values (repeated rows and
the order rows were stored in do not matter). Consecutive receipts are paired
with ``lead`` inside (worker, hour) windows and joined across hour boundaries
through a small per-bucket table, so no worker's beats are handled by a single
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TIMEOUT_S = 10
# Width of the time buckets used to match silences with check instants.
BUCKET_S = 3600


def utc_text(ts: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant as UTC wall-clock text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def last_seen(heartbeats: DataFrame) -> DataFrame:
    """worker, last_seen (greatest receipt), last_seen_text (UTC, seconds)."""
    latest = heartbeats.groupBy("worker").agg(F.max("received_at").alias("last_seen"))
    return latest.select("worker", "last_seen", utc_text(F.col("last_seen")).alias("last_seen_text"))


def receipts_with_next(heartbeats: DataFrame) -> DataFrame:
    """worker, received_at, next_at (the following distinct receipt or null).

    Receipts are paired inside (worker, hour bucket) windows, so even a worker
    holding a large share of all rows is spread over many tasks; the last
    receipt of a bucket takes the first receipt of the worker's next non-empty
    bucket, found with a window over the small per-bucket table."""
    receipts = heartbeats.select("worker", "received_at").distinct().withColumn(
        "bucket", _bucket(F.col("received_at"))
    )
    inside = Window.partitionBy("worker", "bucket").orderBy("received_at")
    paired = receipts.withColumn("next_at", F.lead("received_at").over(inside))
    firsts = receipts.groupBy("worker", "bucket").agg(F.min("received_at").alias("first_at"))
    following = firsts.select(
        "worker",
        "bucket",
        F.lead("first_at").over(Window.partitionBy("worker").orderBy("bucket")).alias("next_bucket_first"),
    )
    return paired.join(following, ["worker", "bucket"], "left").select(
        "worker", "received_at", F.coalesce("next_at", "next_bucket_first").alias("next_at")
    )


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def silences(heartbeats: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """One row per silence: each consecutive receipt pair more than
    ``timeout_s`` apart, and each worker's last receipt when the table's
    greatest receipt exceeds it by more than the timeout (resumed_at null)."""
    pairs = receipts_with_next(heartbeats)
    table_end = heartbeats.select(F.max("received_at")).scalar()
    gap_end = F.coalesce(F.col("next_at"), table_end)
    silent = pairs.filter(_seconds_between(gap_end, F.col("received_at")) > F.lit(float(timeout_s)))
    return silent.select(
        "worker",
        F.col("received_at").alias("silent_from"),
        (F.col("received_at") + F.make_dt_interval(secs=F.lit(float(timeout_s)))).alias("alert_at"),
        F.col("next_at").alias("resumed_at"),
    )


DAY_US = 86_400_000_000


def daily_availability(heartbeats: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Per worker and UTC day: observed seconds active and inactive, and outages
    (silences whose alert falls on that day).

    From a receipt to the next one, or to the table's greatest receipt, a worker is
    active for the timeout and inactive for the rest. Each such span is divided
    among the days that it touches."""
    end = heartbeats.select(F.max("received_at")).scalar()
    start_us, end_us = F.unix_micros("received_at"), F.unix_micros(F.coalesce("next_at", end))
    spans = receipts_with_next(heartbeats).select("worker", start_us.alias("a"), end_us.alias("b"))
    spans = spans.withColumn("expiry", F.least(F.col("a") + round(timeout_s * 1_000_000), F.col("b")))
    day_of = lambda us: F.floor(us / DAY_US)
    days = spans.select("*", F.explode(F.sequence(day_of(F.col("a")), day_of(F.col("b")))).alias("day"))

    def within(start: str, stop: str) -> Column:
        low, high = F.col("day") * DAY_US, (F.col("day") + 1) * DAY_US
        return F.greatest(F.least(F.col(stop), high) - F.greatest(F.col(start), low), F.lit(0))

    outage = (F.col("expiry") < F.col("b")) & (day_of(F.col("expiry")) == F.col("day"))
    return days.groupBy("worker", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day")).agg(
        (F.sum(within("a", "expiry")) / 1e6).alias("active_seconds"),
        (F.sum(within("expiry", "b")) / 1e6).alias("inactive_seconds"),
        F.count_if(outage).alias("outages"),
    )


def gap_summary(heartbeats: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Per worker: beats, first_seen, last_seen, longest_gap_seconds (null for a
    single receipt), silences (gaps strictly longer than the timeout)."""
    gaps = receipts_with_next(heartbeats).withColumn(
        "gap", _seconds_between(F.col("next_at"), F.col("received_at"))
    )
    return gaps.groupBy("worker").agg(
        F.count(F.lit(1)).alias("beats"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.max("gap").alias("longest_gap_seconds"),
        F.count(F.when(F.col("gap") > F.lit(float(timeout_s)), True)).alias("silences"),
    )


def gap_quantiles(heartbeats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per worker with at least one gap: gaps, approximate p50 and p99 gap
    (each an actual gap whose rank is within 1/accuracy of the target)."""
    gaps = receipts_with_next(heartbeats).filter(F.col("next_at").isNotNull()).withColumn(
        "gap", _seconds_between(F.col("next_at"), F.col("received_at"))
    )
    return gaps.groupBy("worker").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap", 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx("gap", 0.99, accuracy).alias("p99_seconds"),
    )


def _bucket(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(BUCKET_S)).cast("bigint")


def inactive_at(heartbeats: DataFrame, checks: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """One row per (check_at, worker) with the worker silent for strictly more
    than ``timeout_s`` at that instant (``checks`` has one column ``check_at``).

    A receipt r is a worker's last_seen for every check in [r, next receipt).
    Only gaps longer than the timeout can report, and each such gap reports the
    checks in (r + timeout, next). Gaps and checks meet through an equi-join on
    hour buckets (each gap lists the buckets it covers), so no pair of rows is
    formed unless it shares a bucket."""
    pairs = receipts_with_next(heartbeats)
    checks = checks.select("check_at").distinct()
    last_check = checks.select(F.max("check_at")).scalar()
    gap_end = F.coalesce(F.col("next_at"), last_check + F.expr("INTERVAL 1 SECOND"))
    long_gaps = pairs.filter(_seconds_between(gap_end, F.col("received_at")) > F.lit(float(timeout_s)))
    start_bucket = _bucket(F.col("received_at") + F.make_dt_interval(secs=F.lit(float(timeout_s))))
    spread = long_gaps.select(
        "worker",
        "received_at",
        "next_at",
        F.explode(F.sequence(start_bucket, _bucket(gap_end))).alias("bucket"),
    )
    keyed_checks = checks.select("check_at", _bucket(F.col("check_at")).alias("bucket"))
    matched = spread.join(keyed_checks, "bucket").filter(
        (_seconds_between(F.col("check_at"), F.col("received_at")) > F.lit(float(timeout_s)))
        & (F.col("next_at").isNull() | (F.col("check_at") < F.col("next_at")))
    )
    return matched.select(
        "check_at",
        "worker",
        F.col("received_at").alias("last_seen"),
        _seconds_between(F.col("check_at"), F.col("received_at")).alias("silent_seconds"),
    )


def known_at(heartbeats: DataFrame, checks: DataFrame) -> DataFrame:
    """check_at, known = number of workers with a receipt at or before it.

    Exact and balanced: first receipts are counted per hour bucket and
    prefix-summed over the bucket range (one row per hour of the span, not per
    row of data); only workers first seen in a check's own bucket are compared
    with that check row by row."""
    first = heartbeats.groupBy("worker").agg(F.min("received_at").alias("first_at"))
    first = first.withColumn("bucket", _bucket(F.col("first_at")))
    per_bucket = first.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    keyed = checks.select("check_at", _bucket(F.col("check_at")).alias("bucket"))

    low = F.least(first.select(F.min("bucket")).scalar(), keyed.select(F.min("bucket")).scalar())
    high = F.greatest(first.select(F.max("bucket")).scalar(), keyed.select(F.max("bucket")).scalar())
    spine = first.sparkSession.range(1).select(F.explode(F.sequence(low, high)).alias("bucket"))
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        spine.join(per_bucket, "bucket", "left")
        .select("bucket", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before"))
    )
    same_bucket = (
        keyed.join(first.select("bucket", "first_at"), "bucket")
        .filter(F.col("first_at") <= F.col("check_at"))
        .groupBy("check_at")
        .agg(F.count(F.lit(1)).alias("same"))
    )
    return (
        keyed.join(before, "bucket", "left")
        .join(same_bucket, "check_at", "left")
        .select("check_at", (F.coalesce("before", F.lit(0)) + F.coalesce("same", F.lit(0))).alias("known"))
    )


def activity_series(heartbeats: DataFrame, checks: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """check_at, active, inactive: known workers split by the timeout rule."""
    checks = checks.select("check_at").distinct()
    inactive = inactive_at(heartbeats, checks, timeout_s).groupBy("check_at").agg(
        F.count(F.lit(1)).alias("inactive")
    )
    return (
        known_at(heartbeats, checks)
        .join(inactive, "check_at", "left")
        .select(
            "check_at",
            (F.col("known") - F.coalesce("inactive", F.lit(0))).alias("active"),
            F.coalesce("inactive", F.lit(0)).alias("inactive"),
        )
    )


def check_grid(heartbeats: DataFrame, every_s: int = 900) -> DataFrame:
    """Check instants every ``every_s`` seconds from the first receipt's
    instant to just past the last one (a parameter table derived from data)."""
    bounds = heartbeats.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi"))
    step = F.make_dt_interval(secs=F.lit(float(every_s)))
    return bounds.select(
        F.explode(F.sequence(F.col("lo"), F.col("hi") + step, step)).alias("check_at")
    )
