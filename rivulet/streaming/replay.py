"""Replay of quarantined broker records after their schema was widened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.broker import DECODED_COLUMNS, POSITION, decode_records, distinct_positions
from rivulet.streaming.upsert import committed_versions, read_latest, write_snapshot


def replay_quarantine(records: DataFrame, decoded: str, quarantine: str, weight_type: str = "bigint") -> DataFrame:
    """Decode the records of the ``quarantine`` table again, move those that are
    usable now to the ``decoded`` table, and report on each: topic, partition,
    offset, reason, recovered, weight.

    ``records`` is the raw table, which still has their keys and times. Both tables
    get a new snapshot, the decoded one first and by position, so a replay that is
    cut off can simply be repeated."""
    spark = records.sparkSession
    held = read_latest(spark, quarantine)
    version = committed_versions(spark, quarantine)[-1] + 1
    again = decode_records(records.join(held.select(*POSITION), POSITION, "left_semi"), weight_type)
    report = f"{quarantine}/replay={version}"
    distinct_positions(again).write.mode("overwrite").parquet(report)
    again = spark.read.schema(again.schema).parquet(report)

    recovered = again.where("reason is null").select(*DECODED_COLUMNS)
    target = read_latest(spark, decoded)
    new = recovered.join(target.select(*POSITION), POSITION, "left_anti").select(*DECODED_COLUMNS)
    write_snapshot(target.select(*DECODED_COLUMNS).union(new), committed_versions(spark, decoded)[-1] + 1, decoded)
    write_snapshot(held.join(recovered.select(*POSITION), POSITION, "left_anti").select(held.columns), version, quarantine)
    found = again.select(*POSITION, F.col("reason").isNull().alias("recovered"), "weight")
    return held.select(*POSITION, "reason").join(found, POSITION)
