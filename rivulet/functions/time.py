"""Time columns: processing time, epoch seconds, UTC text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_processing_time(df: DataFrame, name: str = "proc_time", recorded: str | None = None) -> DataFrame:
    """Append a processing-time column.

    On a live stream it is ``current_timestamp()``, one value per micro-batch.
    When the input records when each row arrived (``recorded``), that column is
    used instead, so replays and restarts see the same processing times."""
    value = F.col(recorded) if recorded else F.current_timestamp()
    return df.withColumn(name, value)


def epoch_seconds_now() -> Column:
    """Current epoch seconds, fixed for one query or micro-batch."""
    return F.unix_seconds(F.current_timestamp())


# (start, length) of year, month, day, hour, minute, second in yyyyMMddHHmmss.
STAMP_PARTS = [(1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2)]


def stamp_epoch_seconds(stamp: Column) -> Column:
    """``yyyyMMddHHmmss`` text read in UTC as epoch seconds; null unless it is
    exactly 14 digits forming a real date and time (whatever the session zone)."""
    valid = stamp.rlike(r"\A[0-9]{14}\z") & F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss")).isNotNull()
    parts = [F.substring(stamp, start, size).cast("int") for start, size in STAMP_PARTS]
    return F.when(valid, F.unix_seconds(F.when(valid, F.make_timestamp(*parts, F.lit("UTC")))))
