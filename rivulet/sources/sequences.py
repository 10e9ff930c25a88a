"""Counting sources: integers as text lines, for driving jobs without input files.

``rate-micro-batch`` emits a fixed number of rows per micro-batch with a
monotonically rising ``value``, deterministically and replayably (its offsets
are the row numbers), so a restarted query resumes the sequence exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence_stream(spark: SparkSession, rows_per_batch: int, cycle: int | None = None) -> DataFrame:
    """A stream of ``line`` = 1, 2, 3, ... as text, or 1..cycle repeated when
    ``cycle`` is given, with ``seq`` = the 0-based row number."""
    rows = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch)).load()
    number = F.col("value") + 1 if cycle is None else F.pmod(F.col("value"), F.lit(cycle)) + 1
    return rows.select(F.col("value").alias("seq"), number.cast("string").alias("line"))


def sequence_table(spark: SparkSession, count: int, cycle: int | None = None) -> DataFrame:
    """The first ``count`` values of the same sequence as a batch DataFrame."""
    rows = spark.range(count)
    number = F.col("id") + 1 if cycle is None else F.pmod(F.col("id"), F.lit(cycle)) + 1
    return rows.select(F.col("id").alias("seq"), number.cast("string").alias("line"))
