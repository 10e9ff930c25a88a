"""Streams that write to logged sinks and catalog tables, and joins as of a time."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rivulet.operators.as_of import join_as_of
from rivulet.plans import line_jobs
from rivulet.streaming.logged_sink import read_log, read_rows, run_logged


def test_a_failed_attempt_leaves_an_abort_and_nothing_else(spark, workdir):
    source, sink, checkpoint = (f"{workdir}/{n}" for n in ("lines", "sink", "checkpoint"))
    for n in range(2):
        spark.range(n * 50, n * 50 + 50).selectExpr("id", "concat('line ', id) AS line").coalesce(2).write.mode("append").parquet(source)
        stream = spark.readStream.schema("id long, line string").parquet(source)
        run_logged(stream, checkpoint, sink, [(0, 1), (1, 1), (1, 2)] if n else [(0, 1)])
    log = [(r.batch_id, r.attempt, r.outcome, r.n_lines) for r in read_log(spark, sink).orderBy("batch_id", "attempt").collect()]
    assert log == [(0, 1, "abort", 0), (0, 2, "commit", 50), (1, 1, "abort", 0), (1, 2, "abort", 0), (1, 3, "commit", 50)]
    # The stream stops before it notes its last batch as done, and repeats it.
    os.remove(f"{checkpoint}/commits/1")
    os.remove(f"{checkpoint}/commits/.1.crc")
    run_logged(stream, checkpoint, sink)
    assert read_log(spark, sink).count() == 5
    rows = read_rows(spark, sink, stream.schema).collect()
    assert sorted((r.id, r.line) for r in rows) == [(i, f"line {i}") for i in range(100)]


def test_inserts_into_a_named_table_resume(spark, workdir):
    # Made-up product lines.
    lines = [(1, "4 pen"), (2, "x pen"), (3, '5 a,"b"'), (4, "6 ")]
    rows = [(i, "products", dt.datetime(2026, 3, 2), line) for i, line in lines]
    schema = "line_id long, channel string, received_at timestamp, line string"
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/socket_lines.parquet")
    spark.sql("DROP TABLE IF EXISTS values_for_test")
    for _ in range(2):
        line_jobs.product_lines_to_csv_table(spark, workdir, "values_for_test", f"{workdir}/job")
        got = sorted(tuple(r) for r in spark.sql("SELECT line_id, c1, c2 FROM values_for_test").collect())
        assert got == [(1, 11, "pen"), (3, 13, 'a,"b"')]
    spark.sql("DROP TABLE values_for_test")


def test_each_request_meets_one_of_many_versions(spark):
    versions = spark.range(10_000).select(F.lit(42).alias("item"), F.timestamp_seconds(F.col("id") * 100).alias("since"), F.col("id").alias("name"))
    versions = versions.union(spark.createDataFrame([(7, dt.datetime(2026, 1, 1), 0)], versions.schema))
    rows = spark.range(-50, 5000).select(F.lit(42).alias("item"), F.timestamp_seconds(F.col("id") * 197).alias("at"), "id")
    rows = rows.union(rows.limit(5).withColumn("item", F.lit(7)))
    got = join_as_of(rows, versions, "item", "at", "since", block_s=3600)
    assert got.count() == 5055
    wrong = F.col("version.name") != F.least(F.floor(F.col("id") * 197 / 100), F.lit(9999))
    assert got.where((F.col("id") >= 0) & (F.col("version").isNull() | wrong)).count() == 0
    assert got.where("id < 0 and version is not null").count() == 0
