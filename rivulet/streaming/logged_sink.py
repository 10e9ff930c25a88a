"""A streaming sink that keeps a log of its own commits and aborts.

Tasks write Parquet files. Spark then tells the sink how the attempt at the batch
ended: a commit names the files that count from now on, an abort removes what was
written. Each is one small file in ``log``, so the log stays complete when the
stream's checkpoint forgets old batches, and readers see committed files only. A
task that is killed may leave a file behind; no commit names it, so nobody reads it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from rivulet.streaming.runner import run_stream

LOG = "batch_id long, attempt int, outcome string, n_lines long, files array<string>"


@dataclass
class Written(WriterCommitMessage):
    """A file that a task wrote, null if it had no rows."""

    file: str | None
    n_lines: int


class LoggedWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str, failing: list[list[int]]):
        self._path = path
        self._failing = failing

    def _open(self) -> tuple[pafs.FileSystem, str]:
        store, root = pafs.FileSystem.from_uri(self._path)
        for folder in ("log", "data"):
            store.create_dir(f"{root}/{folder}", recursive=True)
        return store, root

    def _attempts(self, store: pafs.FileSystem, root: str) -> list[tuple[int, int, str]]:
        """Batch, attempt and outcome of each log entry, which its name tells."""
        names = (f.base_name.removesuffix(".json").split("-") for f in store.get_file_info(pafs.FileSelector(f"{root}/log")) if f.base_name[0].isdigit())
        return [(int(batch), int(attempt), outcome) for batch, attempt, outcome in names]

    def _is_failing(self, store: pafs.FileSystem, root: str) -> bool:
        if not self._failing:
            return False
        attempts = self._attempts(store, root)
        batch = max((b for b, _, outcome in attempts if outcome == "commit"), default=-1) + 1
        return [batch, 1 + sum(b == batch for b, _, _ in attempts)] in self._failing

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = self._open()
        failing = self._is_failing(store, root)
        name, n, writer = f"{uuid.uuid4().hex}.parquet", 0, None
        try:
            for batch in iterator:
                if batch.num_rows:
                    writer = writer or pq.ParquetWriter(f"{root}/data/{name}", batch.schema, filesystem=store)
                    writer.write_batch(batch)
                    n += batch.num_rows
                    if failing:
                        raise RuntimeError("this attempt was asked to fail")
        except BaseException:
            if writer:
                writer.close()
                store.delete_file(f"{root}/data/{name}")
            raise
        if writer:
            writer.close()
        return Written(name if writer else None, n)

    def _log(self, store: pafs.FileSystem, root: str, batch: int, outcome: str, written: list[Written]) -> None:
        attempt = 1 + sum(b == batch for b, _, _ in self._attempts(store, root))
        entry = {"batch_id": batch, "attempt": attempt, "outcome": outcome, "n_lines": sum(w.n_lines for w in written), "files": [w.file for w in written]}
        with store.open_output_stream(f"{root}/log/{batch}-{attempt}-{outcome}.json") as stream:
            stream.write(json.dumps(entry).encode())

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        store, root = self._open()
        written = [m for m in messages if m and m.file]
        if any(b == batchId and outcome == "commit" for b, _, outcome in self._attempts(store, root)):
            # The stream stopped before it noted the batch as done, and repeated it.
            self._remove(store, root, written)
        else:
            self._log(store, root, batchId, "commit", written)

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        store, root = self._open()
        self._remove(store, root, [m for m in messages if m and m.file])
        self._log(store, root, batchId, "abort", [])

    def _remove(self, store: pafs.FileSystem, root: str, written: list[Written]) -> None:
        for w in written:
            store.delete_file(f"{root}/data/{w.file}")


class LoggedSink(DataSource):
    """``writeStream.format("logged").option("path", folder)``; the option ``failing``
    lists attempts ``[batch, attempt]`` that fail after part of their rows."""

    @classmethod
    def name(cls) -> str:
        return "logged"

    def streamWriter(self, schema: StructType, overwrite: bool) -> LoggedWriter:
        return LoggedWriter(self.options["path"], json.loads(self.options.get("failing", "[]")))


def run_logged(rows: DataFrame, checkpoint: str, folder: str, failing: list[tuple[int, int]] = ()) -> None:
    """Deliver a stream through the logged sink, restarting it from its checkpoint
    after each attempt that was asked to fail. Any other failure is raised."""
    rows.sparkSession.dataSource.register(LoggedSink)
    for restarts_left in range(len(failing), -1, -1):
        try:
            return run_stream(rows, checkpoint, folder, fmt="logged", options={"failing": json.dumps(list(failing))})
        except StreamingQueryException as error:
            if not restarts_left or "asked to fail" not in str(error):
                raise


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each attempt at a batch: batch_id, attempt, outcome, n_lines, files."""
    return spark.read.schema(LOG).json(f"{folder}/log")


def read_rows(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows of committed attempts."""
    committed = read_log(spark, folder).where("outcome = 'commit'").select(F.explode("files").alias("file"))
    rows = spark.read.schema(schema).parquet(f"{folder}/data").withColumn("file", F.col("_metadata.file_name"))
    return rows.join(committed, "file", "left_semi").drop("file")
