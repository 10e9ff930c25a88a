"""Figures of every micro-batch of a stream, kept by batch id.

Spark itself remembers only the latest batches of a running query. A listener
writes each batch's figures to a small file as soon as the batch is committed, so
they outlast restarts; a batch that is replayed replaces its file.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from rivulet.streaming.upsert import hadoop_fs

PROGRESS = "batch_id long, input_rows long, processing_ms long, state_rows long"


class ProgressLog(StreamingQueryListener):
    """Writes the progress of the query called ``name`` below ``folder``."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self._spark, self._name, self._folder = spark, name, folder
        self._run = None
        self.finished = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self._name:
            self._run = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name != self._name:
            return
        row = {
            "batch_id": progress.batchId,
            "input_rows": progress.numInputRows,
            "processing_ms": progress.batchDuration,
            "state_rows": sum(operator.numRowsTotal for operator in progress.stateOperators),
        }
        if row["input_rows"]:
            fs, path = hadoop_fs(self._spark, f"{self._folder}/{progress.batchId}.json")
            stream = fs.create(path, True)
            stream.write(json.dumps(row).encode())
            stream.close()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self.finished.set()


@contextmanager
def recorded_progress(spark: SparkSession, folder: str, timeout_s: int = 60) -> Iterator[str]:
    """Record a query started in this block under the name that the block is given."""
    log = ProgressLog(spark, f"recorded-{uuid.uuid4().hex}", folder)
    spark.streams.addListener(log)
    try:
        yield log._name
        log.finished.wait(timeout_s)  # events arrive a little after their batch
    finally:
        spark.streams.removeListener(log)


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each batch with input, those of earlier runs included."""
    return spark.read.schema(PROGRESS).json(folder)
