"""An audit table of the checkpoint notifications a stream receives.

Per source and sink instance of a query:

* ``restore``  - a run resumed from the checkpoint at its last committed batch;
* ``snapshot`` - a micro-batch's planned source positions were written to the
  offset log before the batch ran (one row per source instance);
* ``commit``   - the sink finished the batch and the commit log recorded it.

Snapshots and commits are read from the checkpoint's own logs; restores are
recorded by ``run_audited`` when it starts a query over an existing
checkpoint. Reading never changes the checkpoint.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.streaming.runner import run_stream
from rivulet.streaming.upsert import hadoop_fs

EVENT_SCHEMA = "instance string, batch_id bigint, event string, detail string, at_ms bigint"


def _last_commit(spark: SparkSession, checkpoint: str) -> int | None:
    fs, root = hadoop_fs(spark, f"{checkpoint}/commits")
    if not fs.exists(root):
        return None
    ids = [int(s.getPath().getName()) for s in fs.listStatus(root) if s.getPath().getName().isdigit()]
    return max(ids) if ids else None


def run_audited(spark: SparkSession, df: DataFrame, checkpoint: str, sink: str, audit: str, **kwargs) -> None:
    """Run a query like ``run_stream``, appending a ``restore`` row per source
    and the sink to ``audit`` when it resumes an existing checkpoint."""
    resumed = _last_commit(spark, checkpoint)
    if resumed is not None:
        n_sources = len(_source_indexes(spark, checkpoint)) or 1
        now = int(time.time() * 1000)
        rows = [(f"source-{i}", resumed, "restore", None, now) for i in range(n_sources)]
        rows.append(("sink", resumed, "restore", None, now))
        spark.createDataFrame(rows, EVENT_SCHEMA).write.mode("append").json(audit)
    run_stream(df, checkpoint, sink, **kwargs)


def _source_indexes(spark: SparkSession, checkpoint: str) -> list[int]:
    fs, root = hadoop_fs(spark, f"{checkpoint}/sources")
    if not fs.exists(root):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(root) if s.getPath().getName().isdigit())


def checkpoint_event_log(spark: SparkSession, checkpoint: str, audit: str | None = None) -> DataFrame:
    """instance, batch_id, event, detail (the recorded source position), at_ms."""
    def log(folder: str) -> DataFrame:
        return (
            spark.read.option("pathGlobFilter", "[0-9]*")
            .text(f"{checkpoint}/{folder}")
            .select(
                F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)$", 1).cast("bigint").alias("batch_id"),
                F.col("_metadata.file_modification_time").alias("mtime"),
                F.col("value").alias("line"),
            )
        )

    # An offset file holds a version line, a metadata line, then one line per
    # source instance in source order.
    offsets = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "[0-9]*")
        .load(f"{checkpoint}/offsets")
        .select(
            F.regexp_extract(F.col("path"), r"/([0-9]+)$", 1).cast("bigint").alias("batch_id"),
            F.col("modificationTime").alias("mtime"),
            F.posexplode(F.split(F.col("content").cast("string"), "\n")).alias("pos", "line"),
        )
        .filter((F.col("pos") >= 2) & (F.col("line") != ""))
    )
    snapshots = offsets.select(
        F.concat(F.lit("source-"), (F.col("pos") - 2).cast("string")).alias("instance"),
        "batch_id",
        F.lit("snapshot").alias("event"),
        F.col("line").alias("detail"),
        F.unix_millis("mtime").alias("at_ms"),
    )
    commits = log("commits").filter(F.col("line").startswith("{")).select(
        F.lit("sink").alias("instance"),
        "batch_id",
        F.lit("commit").alias("event"),
        F.lit(None).cast("string").alias("detail"),
        F.unix_millis("mtime").alias("at_ms"),
    )
    events = snapshots.unionByName(commits)
    if audit is not None:
        fs, root = hadoop_fs(spark, audit)
        if fs.exists(root):
            events = events.unionByName(spark.read.schema(EVENT_SCHEMA).json(audit))
    return events
