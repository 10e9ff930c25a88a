"""Hand a running count over to a rebuilt job with a checkpoint of its own.

The counts and positions of the old job are read from its checkpoint, which stays
as it is, and written to a table of the new job. The new job's state begins with
these counts, and it reads the records beyond those positions. A later restart
needs the new job's folder only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.streaming import broker_jobs as jobs
from rivulet.streaming.runner import await_stream
from rivulet.streaming.state_readers import read_value_state, source_offsets_from_files
from rivulet.streaming.upsert import path_exists

PARTITION = ["topic", "partition"]


def up_to(stops: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Keep records up to and including the ``offset`` that ``stops`` has for their topic partition."""
    stops = stops.select(*PARTITION, F.col("offset").alias("stop"))
    return lambda records: records.join(stops, PARTITION).where("offset <= stop").select(records.columns)


def beyond(stops: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Keep the other records: those beyond, and those of topic partitions without a stop."""
    stops = stops.select(*PARTITION, F.col("offset").alias("stop"))
    return lambda records: records.join(stops, PARTITION, "left").where("stop is null or offset > stop").select(records.columns)


def middle_offsets(records: DataFrame) -> DataFrame:
    """The mean of the smallest and greatest offset of each topic partition, rounded down."""
    return records.groupBy(*PARTITION).agg(F.expr("(min(offset) + max(offset)) div 2").alias("offset"))


def run_count_until(spark: SparkSession, source: str, folder: str, stops: DataFrame) -> jobs.CountLayout:
    """Count the records up to ``stops`` and leave counts and positions behind."""
    layout = jobs.CountLayout(folder)
    jobs.run_decode(spark, source, layout, choose=up_to(stops))
    await_stream(jobs.start_count(spark, layout))
    return layout


def run_taken_over_count(spark: SparkSession, source: str, old: jobs.CountLayout, folder: str) -> jobs.CountLayout:
    """Take the count of ``old`` over and go on with the records beyond it. Calling
    it again with the same folder resumes the new job."""
    layout = jobs.CountLayout(folder)
    counts, positions = f"{folder}/taken-over/counts", f"{folder}/taken-over/positions"
    if not path_exists(spark, f"{positions}/_SUCCESS"):
        saved = read_value_state(spark, old.count_checkpoint, "count").select(F.col("key").alias("weight"), F.col("value").alias("count"))
        saved.write.mode("overwrite").parquet(counts)
        reached = source_offsets_from_files(spark, old.count_checkpoint, jobs.DECODED_WITH_STATUS, old.decoded)
        reached.write.mode("overwrite").parquet(positions)
    stops = spark.read.schema("topic string, partition int, offset long").parquet(positions)
    jobs.run_decode(spark, source, layout, choose=beyond(stops))
    await_stream(jobs.start_count(spark, layout, spark.read.schema("weight int, count long").parquet(counts)))
    return layout


def handover_report(spark: SparkSession, layout: jobs.CountLayout) -> DataFrame:
    """weight, saved_count (taken over), new_count (added since), count (both)."""
    saved = spark.read.schema("weight int, count long").parquet(f"{layout.root}/taken-over/counts")
    state = read_value_state(spark, layout.count_checkpoint, "count").select(F.col("key").alias("weight"), F.col("value").alias("total"))
    joined = state.join(saved, "weight", "left").withColumn("saved_count", F.coalesce("count", F.lit(0)))
    return joined.select("weight", "saved_count", (F.col("total") - F.col("saved_count")).alias("new_count"), F.col("total").alias("count"))
