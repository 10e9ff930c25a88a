"""Batch and streaming loaders for Parquet tables stored as ``<dir>/<name>.parquet``.

Both loaders pass the declared schema, so the scan never infers one and column
pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table as a batch DataFrame under its declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: str | None = None,
) -> DataFrame:
    """Read one table as a replayable stream under its declared schema.

    A file stream source must be given a folder; ``pathGlobFilter`` keeps only
    this table's file(s), either one ``name.parquet`` file or a folder of part
    files under that name. The source's file log records which files each
    micro-batch consumed, which makes replay after a restart exact.
    """
    path = table_path(data_dir, name)
    return stream_parquet(
        spark, path, TABLES[name], max_files_per_trigger, max_bytes_per_trigger
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: str | None = None,
) -> DataFrame:
    """Stream a Parquet file or a folder of Parquet files under a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_single_file(spark, path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a file rather than a folder, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def file_stamps(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Size and modification time of a table's file, or of each data file in its folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {f.getPath().getName(): (f.getLen(), f.getModificationTime()) for f in fs.listStatus(hadoop_path) if f.getPath().getName()[0] not in "._"}
