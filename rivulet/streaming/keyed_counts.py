"""Per-row running counts on a stream, kept entirely in Spark's JVM.

Each micro-batch is numbered with the block-split running count
(``rivulet.operators.running``), then offset by the key's total before the
batch, read from a totals table; the batch's new totals are merged into the
next snapshot of that table. The totals table is the cross-batch state:
snapshot ``version=<batch_id>`` is derived only from the snapshot before it
and the batch, and the batch's rows are written to ``batch_id=<id>`` with
overwrite, so a batch replayed after a restart produces the same rows and the
same totals. Nothing runs per key in Python, so the cost does not grow with
the number of distinct keys beyond the joins on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.running import running_count
from pyspark.sql.streaming import StreamingQuery

from rivulet.sources.tables import stream_parquet
from rivulet.streaming.processors import RunningCounter
from rivulet.streaming.runner import await_stream, run_stream, start_stream
from rivulet.streaming.upsert import committed_versions, write_snapshot


def number_batch(
    batch: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    rows_folder: str,
    totals_table: str,
) -> None:
    spark = batch.sparkSession
    keys = list(keys)
    batch = batch.persist()
    earlier = [v for v in committed_versions(spark, totals_table) if v < batch_id]
    before = spark.read.parquet(f"{totals_table}/version={earlier[-1]}") if earlier else None
    rows = running_count(batch, keys, order, blocks, "running_count", base=before)
    rows.write.mode("overwrite").parquet(f"{rows_folder}/batch_id={batch_id}")

    added = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    if before is not None:
        totals = (
            before.unionByName(added)
            .groupBy(*keys)
            .agg(F.sum("count").cast("bigint").alias("count"))
        )
    else:
        totals = added
    write_snapshot(totals, batch_id, totals_table)
    batch.unpersist()


def start_keyed_running_count(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    checkpoint: str,
    rows_folder: str,
    totals_table: str,
) -> StreamingQuery:
    """Start the stream, appending numbered rows under ``rows_folder`` and
    keeping per-key totals in ``totals_table``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        number_batch(batch, batch_id, keys, order, blocks, rows_folder, totals_table)

    return start_stream(stream, checkpoint, foreach_batch=each)


def run_keyed_running_count(*args, **kwargs) -> None:
    """Run ``start_keyed_running_count`` until its available input is consumed."""
    await_stream(start_keyed_running_count(*args, **kwargs))


def run_running_count_by_state(stream: DataFrame, key: str, order: Sequence[str], block: Column, root: str) -> DataFrame:
    """The same running counts with each key's total in the state store.

    One stream numbers the rows of each (key, block) of a micro-batch and writes
    them with the size of every block. A second one, keyed by ``key``, reads only
    these sizes and turns them into the blocks' starts. ``block`` is an expression
    that does not decrease in the order and bounds what one task numbers.

    Returns all rows so far with ``running_count``; calling it again with the same
    ``root`` resumes both streams."""
    spark = stream.sparkSession
    within = Window.partitionBy(key, "block").orderBy(*order)

    def number(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("block", block).withColumn("nth", F.row_number().over(within).cast("bigint"))
        folder = f"{root}/rows/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(folder)
        sizes = batch.sparkSession.read.schema(rows.schema).parquet(folder).groupBy(key, "block").agg(F.max("nth").alias("size"))
        sizes.write.mode("overwrite").parquet(f"{root}/blocks/batch_id={batch_id}")

    run_stream(stream, f"{root}/checkpoint", foreach_batch=number)
    key_type = stream.schema[key].dataType.simpleString()
    blocks = stream_parquet(spark, f"{root}/blocks", f"{key} {key_type}, block bigint, size bigint, batch_id bigint")
    place = ["batch_id", "block"]
    starts_schema = f"{key} {key_type}, batch_id bigint, block bigint, start bigint"
    starts = blocks.groupBy(key).transformWithStateInPandas(RunningCounter(key, place, "size"), starts_schema, "Append", "None")
    run_stream(starts, f"{root}/count-checkpoint", f"{root}/starts")

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stream.schema)
    rows = spark.read.schema(f"{columns}, block bigint, nth bigint, batch_id bigint").parquet(f"{root}/rows")
    starts = spark.read.schema(starts_schema).parquet(f"{root}/starts")
    return rows.join(starts, [key, *place]).select(*stream.columns, (F.col("start") + F.col("nth")).alias("running_count"))
