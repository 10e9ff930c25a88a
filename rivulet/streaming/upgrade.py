"""Upgrade a running count to a version whose state holds one more field.

The state is stored as Avro records, whose schema is kept in the checkpoint. A new
version may add fields, which are null in what an older one saved. A version whose
fields can't take over the saved ones is refused when it starts, before it changes
anything, so the checkpoint stays usable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from rivulet.operators.broker import decode_records, distinct_positions, usable
from rivulet.session import session_conf
from rivulet.streaming.processors import DatedCounter, KeyCounter, partial_counts
from rivulet.streaming.runner import run_stream, ship_package, task_partitions
from rivulet.streaming.state_readers import read_state

AVRO = {"spark.sql.streaming.stateStore.encodingFormat": "avro"}
ARRIVED = "weight int, ts timestamp, part int"


def land_usable(records: DataFrame, choose: Callable[[DataFrame], DataFrame], folder: str, part: int) -> None:
    """Write the chosen records, decoded and once a position, for the count to read."""
    chosen = usable(distinct_positions(decode_records(choose(records))))
    chosen.select("weight", "ts").write.mode("overwrite").parquet(f"{folder}/part={part}")


def run_version(spark: SparkSession, arrived: str, folder: str, processor: StatefulProcessor) -> None:
    """Count what has arrived since the last run, with this version of the state.

    The package is shipped before the query is built. So all versions run their Python
    in the same environment, and a version takes over the idle workers of the last."""
    ship_package(spark)
    rows = spark.readStream.schema(ARRIVED).parquet(arrived).select("weight", F.unix_micros("ts").alias("ts_us"))
    with session_conf(spark, AVRO | {"spark.sql.shuffle.partitions": str(task_partitions(spark))}):
        counted = partial_counts(rows, "weight", "ts_us").groupBy("weight").transformWithStateInPandas(processor, "weight int, count long", "Append", "None")
        run_stream(counted, f"{folder}/checkpoint", f"{folder}/changes")


def first_version() -> StatefulProcessor:
    return KeyCounter("weight")


def second_version() -> StatefulProcessor:
    """Also keeps the latest time among the records that it counted itself."""
    return DatedCounter("weight", "ts_us")


def read_dated_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The state of the second version: weight, count, last_ts."""
    with session_conf(spark, AVRO):
        state = read_state(spark, f"{folder}/checkpoint", "count")
    return state.select("key.weight", "value.count", F.timestamp_micros("value.last_us").alias("last_ts"))
