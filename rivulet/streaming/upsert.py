"""Tables kept current by upserting after every micro-batch.

Plain Parquet folders cannot update rows in place, so an upserted table is a
series of immutable snapshots ``<table>/version=<batch_id>``. A micro-batch
merges its changed keys into the newest snapshot older than itself and writes
the result as its own snapshot; a replayed batch rewrites the same snapshot,
so replays after a restart are idempotent. Readers take the newest snapshot
that finished writing (it holds a ``_SUCCESS`` marker).

The merge is a distributed anti-join plus union on the key; nothing passes
through the driver except the list of snapshot folder names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return fs.exists(hpath)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Batch ids of the snapshots that finished writing, ascending."""
    fs, root = hadoop_fs(spark, table)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def read_latest(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The newest committed snapshot, or None when the table has none yet."""
    versions = committed_versions(spark, table)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{table}/version={versions[-1]}")


def upsert_batch(changes: DataFrame, batch_id: int, table: str, keys: Sequence[str]) -> None:
    """Merge ``changes`` (one row per changed key, holding its new values) into
    the snapshot before ``batch_id`` and write snapshot ``batch_id``."""
    spark = changes.sparkSession
    # Changes come from stateful work, which must run once per micro-batch.
    written = f"{table}/changes={batch_id}"
    changes.write.mode("overwrite").parquet(written)
    changes = spark.read.schema(changes.schema).parquet(written)
    earlier = [v for v in committed_versions(spark, table) if v < batch_id]
    if earlier:
        previous = spark.read.schema(changes.schema).parquet(f"{table}/version={earlier[-1]}")
        changed = changes.select(*(F.col(k).alias(f"changed_{k}") for k in keys))
        same = [F.col(k).eqNullSafe(F.col(f"changed_{k}")) for k in keys]
        merged = previous.join(changed, same, "left_anti").unionByName(changes)
    else:
        merged = changes
    merged.write.mode("overwrite").parquet(f"{table}/version={batch_id}")


def write_snapshot(table_rows: DataFrame, batch_id: int, table: str) -> None:
    """Write the whole table as snapshot ``batch_id`` (for callers that have
    already merged the batch into the previous snapshot)."""
    table_rows.write.mode("overwrite").parquet(f"{table}/version={batch_id}")
