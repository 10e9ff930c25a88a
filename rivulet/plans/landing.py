"""Plain text files that land in folders, streamed into one typed table per
folder, with an account of every file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.file_jobs import DECODERS
from rivulet.streaming.runner import run_stream

#: Folders whose format skips empty lines.
SKIP_EMPTY = ("words_json", "words_csv", "people_csv")
OTHER = "other"


def text_file_stream(spark: SparkSession, source: str, path_folders: bool = False) -> DataFrame:
    """Lines of the text files below ``source`` as a stream: ``path``, ``line``.

    Only a line feed ends a line. ``path`` is the file's own path or, with
    ``path_folders``, the name that its ``path=...`` folder gives it."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", str(not path_folders).lower())
    lines = reader.schema("value string, path string" if path_folders else "value string").text(source)
    path = F.col("path") if path_folders else F.col("_metadata.file_path")
    return lines.select(path.alias("path"), F.col("value").alias("line"))


def _folder(path: Column) -> Column:
    name = F.element_at(F.split(path, "/"), -2)
    return F.when(name.isin(*DECODERS), name).otherwise(OTHER)


def _unknown(lines: DataFrame) -> DataFrame:
    return lines.drop("line").withColumn("reason", F.lit("unknown_folder"))


def ingest_folders(lines: DataFrame, root: str) -> None:
    """Run the stream until its input is consumed; the same ``root`` resumes.

    Each folder's lines are decoded by its format into ``tables/<folder>``:
    usable rows under ``status=ok``, the others with raw text and reason under
    ``status=quarantine``. A micro-batch writes its own partition, which a replay
    overwrites."""

    def write(batch: DataFrame, batch_id: int) -> None:
        for name, decode in [*DECODERS.items(), (OTHER, _unknown)]:
            decoded = decode(batch.where(_folder(F.col("path")) == name).withColumn("raw", F.col("line")))
            bad = F.col("reason").isNotNull()
            decoded.withColumns(
                {"raw": F.when(bad, F.col("raw")), "status": F.when(bad, F.lit("quarantine")).otherwise(F.lit("ok"))}
            ).write.mode("overwrite").partitionBy("status").parquet(f"{root}/tables/{name}/batch={batch_id}")
        skipped = (F.col("line") == "") & _folder(F.col("path")).isin(*SKIP_EMPTY)
        files = batch.groupBy("path").agg(F.count("*").alias("lines"), F.count_if(skipped).alias("skipped"))
        files.write.mode("overwrite").parquet(f"{root}/files/batch={batch_id}")

    run_stream(lines, f"{root}/checkpoint", foreach_batch=write)


def file_account(spark: SparkSession, root: str) -> DataFrame:
    """One row per file: its lines, and how many were decoded, quarantined and skipped."""
    rows = None
    for name in [*DECODERS, OTHER]:
        table = spark.read.schema("path string, status string").parquet(f"{root}/tables/{name}").select("path", "status")
        rows = table if rows is None else rows.union(table)
    decoded = rows.groupBy("path").agg(
        F.count_if(F.col("status") == "ok").alias("good"), F.count_if(F.col("status") == "quarantine").alias("quarantined")
    )
    files = spark.read.schema("path string, lines long, skipped long").parquet(f"{root}/files")
    files = files.groupBy("path").agg(F.sum("lines").alias("lines"), F.sum("skipped").alias("skipped"))
    none = F.lit(0).cast("long")
    return files.join(decoded, "path", "left").select(
        "path", "lines", F.coalesce("good", none).alias("good"), F.coalesce("quarantined", none).alias("quarantined"), "skipped"
    )
