"""Continuous ingest of broker records into a decoded table, merged by position.

Each micro-batch is decoded, de-duplicated within itself, and anti-joined with
the positions already in the target before appending. A replayed batch, a rerun
over overlapping input, or a second job over the same data therefore adds only
positions the target lacks. The target is partitioned by topic; of the batch's
topics, the anti-join reads only the positions within the batch's offsets.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import broker as ops
from rivulet.sources.schemas import BROKER_RECORDS
from rivulet.sources.tables import stream_parquet
from rivulet.streaming.runner import run_stream
from rivulet.streaming.upsert import hadoop_fs


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return fs.exists(hpath)


def near_positions(rows: DataFrame) -> Column:
    """True for positions in a topic of ``rows`` and between its offsets there.

    There is one range per topic, and each topic is a folder of the target."""
    ranges = rows.groupBy("topic").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    within = (F.col("topic").eqNullSafe(r.topic) & F.col("offset").between(r.low, r.high) for r in ranges)
    return reduce(or_, within, F.lit(False))


def merge_new_positions(batch: DataFrame, target: str, columns: list[str]) -> None:
    """Append the rows of ``batch`` whose position ``target`` does not hold yet."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(ops.POSITION).select(*columns)
    if _exists(spark, target):
        # A target may hold no row yet, so its schema is given.
        held = spark.read.schema(rows.schema).parquet(target).select(*ops.POSITION).where(near_positions(rows))
        rows = rows.join(held, ops.POSITION, "left_anti")
    rows.write.mode("append").partitionBy("topic").parquet(target)


def run_ingest_merge(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    target: str,
    quarantine: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream ``source`` (broker records), merging decoded rows into ``target``
    and unusable ones into ``quarantine``, both by position."""
    decoded = ops.decode_records(stream_parquet(spark, source, BROKER_RECORDS, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        merge_new_positions(batch.filter(F.col("reason").isNull()), target, ops.DECODED_COLUMNS)
        merge_new_positions(batch.filter(F.col("reason").isNotNull()), quarantine, ops.QUARANTINE_COLUMNS)
        batch.unpersist()

    run_stream(decoded, checkpoint, foreach_batch=merge)
