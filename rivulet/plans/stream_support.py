"""Shared steps of the streaming jobs: open a table as a stream, run a query to
the end of its input with a fresh checkpoint, read the sink back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.parsing import lines_of
from rivulet.session import scratch_path
from rivulet.sources.tables import stream_table
from rivulet.streaming.runner import run_stream


# CSV options under which text round-trips exactly: quotes doubled inside quoted
# cells, no trimming, empty text written as "" and null as \N.
CSV_READ = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "lineSep": "\n",
}
CSV_WRITE = dict(CSV_READ, emptyValue='""')


def socket_stream(spark: SparkSession, data_dir: str, channel: str | None = None) -> DataFrame:
    lines = stream_table(spark, data_dir, "socket_lines")
    return lines if channel is None else lines_of(lines, channel)


def run_to_table(
    df: DataFrame, purpose: str, fmt: str = "parquet", schema=None, read_options=None, **kwargs
) -> DataFrame:
    """Run a streaming query into a new folder and return the folder's rows.

    Reading a file sink's folder consults its ``_spark_metadata`` log, so rows
    of micro-batches that never committed are not visible."""
    spark = df.sparkSession
    root = scratch_path(spark, purpose)
    run_stream(df, f"{root}/checkpoint", f"{root}/table", fmt=fmt, **kwargs)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.options(**(read_options or {})).format(fmt).load(f"{root}/table")


def insert_into_table(parsed: DataFrame, table: str, schema: str, fmt: str, root: str, options: dict[str, str]) -> None:
    """Insert a parsing stream by position into the catalog table ``table``.

    ``parsed`` has the table's columns in order, whatever their names, then
    ``line_id``, ``line`` and ``reason``. The table is declared with ``schema`` if it
    isn't yet, with its files below ``root``. Rows with a ``reason`` go to
    ``root/quarantine``. Calling it again with the same ``root`` inserts only new rows."""
    spark, names = parsed.sparkSession, StructType.fromDDL(schema).fieldNames()
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=f"{root}/table", source=fmt, schema=StructType.fromDDL(schema), **options)
    good = parsed.where("reason is null").select(*(F.col(c).alias(n) for c, n in zip(parsed.columns, names)))
    run_stream(good, f"{root}/checkpoint", table=table, fmt=fmt, options=options)
    bad = parsed.where("reason is not null").select("line_id", "line", "reason")
    run_stream(bad, f"{root}/quarantine-checkpoint", f"{root}/quarantine")


def run_with_quarantine(
    parsed: DataFrame, purpose: str, fmt: str = "parquet", schema: str | None = None, read_options=None, **kwargs
) -> DataFrame:
    """Run a parsing stream whose rows carry ``reason`` (null when usable) and
    the raw input ``line``.

    Usable rows and quarantined rows (with their raw line and reason) are
    written by one query to one exactly-once file sink partitioned by
    ``status`` (``ok`` or ``quarantine``), so a batch's good and quarantined
    rows commit together. Returns the usable rows with the parsed columns."""
    spark = parsed.sparkSession
    root = scratch_path(spark, purpose)
    columns = [c for c in parsed.columns if c not in ("reason", "line")]
    tagged = parsed.select(
        *columns,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("raw_line"),
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantine")).alias("status"),
    )
    run_stream(tagged, f"{root}/checkpoint", f"{root}/table", fmt=fmt, partition_by=["status"], **kwargs)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, reason string, raw_line string, status string")
    table = reader.options(**(read_options or {})).format(fmt).load(f"{root}/table")
    return table.filter(F.col("status") == "ok").select(*columns)
