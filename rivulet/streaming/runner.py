"""Run a streaming query to the end of its available input and read the sink back.

Every query gets a stable checkpoint folder. Running it again with the same
folder resumes where the last committed micro-batch ended: the source's file log
replays exactly the files of an uncommitted batch, and the file sink's
``_spark_metadata`` log hides files of batches that never committed, so a
reader of the sink sees each row exactly once across stops and restarts.
"""

from __future__ import annotations

import os
import tempfile
import time
import zipfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import ROCKSDB_PROVIDER, session_conf

DEFAULT_TIMEOUT_S = 1800

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Stateful processors and UDFs are pickled by reference, so workers import
    ``rivulet`` themselves. When the package is installed on the cluster this
    is a no-op; when it runs from a source tree it is zipped once per
    application and shipped with ``addPyFile``. Spark's driver also starts a
    worker for stateful processors, which takes the package from its folder.
    """
    app_id = spark.sparkContext.applicationId
    if app_id in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if "site-packages" in package_dir or "dist-packages" in package_dir:
        _SHIPPED.add(app_id)
        return
    environment = spark.sparkContext.environment
    paths = [os.path.dirname(package_dir), *filter(None, [environment.get("PYTHONPATH")])]
    environment["PYTHONPATH"] = os.pathsep.join(paths)
    bundle_dir = tempfile.mkdtemp(prefix="rivulet-code-")
    bundle = os.path.join(bundle_dir, "rivulet.zip")
    with zipfile.ZipFile(bundle, "w") as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(bundle)
    _SHIPPED.add(app_id)


def task_partitions(spark: SparkSession) -> int:
    """The session's shuffle partitions, but no more than tasks run at once: for
    stateful Python steps with few rows, as each partition starts a worker in every
    micro-batch."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def start_stream(
    df: DataFrame,
    checkpoint: str,
    sink: str | None = None,
    fmt: str = "parquet",
    output_mode: str = "append",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    options: dict[str, str] | None = None,
    processing_time: str | None = None,
    partition_by: list[str] | None = None,
    shuffle_partitions: int | None = None,
    query_name: str | None = None,
    table: str | None = None,
) -> StreamingQuery:
    """Start a query with a stable checkpoint; ``availableNow`` unless a
    processing-time trigger is given. It writes to the folder ``sink``, or to
    ``table``, a catalog table of format ``fmt``."""
    spark = df.sparkSession
    ship_package(spark)
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    with session_conf(spark, settings):
        if table is not None:
            return writer.toTable(table)
        if foreach_batch is not None or sink is None:
            return writer.start()
        return writer.start(sink)


def await_stream(query: StreamingQuery, timeout_s: int = DEFAULT_TIMEOUT_S, continuous: bool = False) -> None:
    """Wait for an ``availableNow`` query to finish; stop it and fail on timeout.

    A query on a processing-time trigger (``continuous``) keeps running; it is
    stopped once everything available when it started has been processed."""
    if continuous:
        try:
            _wait_until_caught_up(query, timeout_s)
        finally:
            query.stop()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
        return
    finished = query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _caught_up(progress) -> bool:
    """A batch consumed everything its sources offered when it was planned.

    Sources that report no latest offset (file sources) offer all their files
    to a batch unless a per-trigger limit is set, which callers of the
    continuous mode do not set."""
    sources = progress.get("sources") or []
    return bool(sources) and all(
        src.get("latestOffset") in (None, "None") or src.get("endOffset") == src.get("latestOffset")
        for src in sources
    )


def _wait_until_caught_up(query: StreamingQuery, timeout_s: int) -> None:
    """Poll the query's progress until a finished batch has consumed all input
    that was available, without waiting for the next trigger interval."""
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        if query.exception() is not None or not query.isActive:
            return
        if any(_caught_up(p) for p in query.recentProgress):
            return
        time.sleep(0.2)
    raise TimeoutError(f"streaming query {query.name or query.id} did not catch up in {timeout_s}s")


def run_stream(df: DataFrame, checkpoint: str, sink: str | None = None, **kwargs) -> None:
    """Start a query and run it until its available input is consumed."""
    timeout_s = kwargs.pop("timeout_s", DEFAULT_TIMEOUT_S)
    continuous = kwargs.get("processing_time") is not None
    await_stream(start_stream(df, checkpoint, sink, **kwargs), timeout_s, continuous)
