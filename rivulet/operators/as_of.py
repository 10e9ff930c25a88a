"""Join rows to the version of a key that is in effect at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds in a block. Rows of one key within a block are handled by one task.
BLOCK_S = 3600


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, block_s: int = BLOCK_S) -> DataFrame:
    """Add ``version``, the row of ``versions`` with the same ``key`` and the greatest
    ``since`` at or before ``at``, as a struct; null where there is none.

    Rows and versions are sorted together, so a row meets its own version only,
    however many there are. They are sorted within blocks of time; the version in
    effect when a block begins comes from a table with one row for each key and
    block. So a key with a large share of all rows is spread over many tasks."""
    block = lambda column: F.floor(F.unix_seconds(column) / block_s)
    kept = F.struct(*versions.columns)
    # Versions sort before rows of the same instant.
    events = versions.select(key, F.col(since).alias("at"), F.lit(None).cast(rows.schema).alias("row"), kept.alias("version"))
    events = events.union(rows.select(key, F.col(at), F.struct(*rows.columns), F.lit(None).cast(versions.schema)))
    events = events.withColumn("block", block(F.col("at")))
    inside = Window.partitionBy(key, "block").orderBy("at", F.col("row").isNotNull())
    met = events.withColumn("version", F.last("version", ignorenulls=True).over(inside)).where("row is not null")
    blocks = events.groupBy(key, "block").agg(F.max_by("version", F.when(F.col("row").isNull(), F.col("at"))).alias("last"))
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(key, "block", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    return met.join(blocks, [key, "block"], "left").select("row.*", F.coalesce("version", "before").alias("version"))
