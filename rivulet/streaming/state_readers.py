"""Read a streaming checkpoint back as ordinary tables, without changing it.

* keyed state: the ``statestore`` data source, one row per key (or per list
  element), located through the ``state-metadata`` source, which names each
  operator's state variables;
* source positions: the checkpoint's offset log and the file source's log of
  consumed files, for the batches recorded as committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUPPORTED_LOG_VERSION = "v1"


def state_metadata(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per (operator, state store) with operator properties as JSON."""
    return spark.read.format("state-metadata").load(checkpoint)


def state_variables(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per (operator, state variable): operator_id, operator_name,
    store_name, num_partitions, state_name, state_type.

    Operators without named variables (aggregations, de-duplication) report
    their store name as the state name."""
    var_schema = T.StructType(
        [
            T.StructField(
                "stateVariables",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("stateName", T.StringType()),
                            T.StructField("stateVariableType", T.StringType()),
                        ]
                    )
                ),
            )
        ]
    )
    md = state_metadata(spark, checkpoint)
    props = F.from_json("operatorProperties", var_schema)
    with_vars = md.select(
        "operatorId",
        "operatorName",
        "stateStoreName",
        "numPartitions",
        F.explode_outer(props.stateVariables).alias("v"),
    )
    return with_vars.select(
        F.col("operatorId").cast("string").alias("operator_id"),
        F.col("operatorName").alias("operator_name"),
        F.col("stateStoreName").alias("store_name"),
        F.col("numPartitions").alias("num_partitions"),
        F.coalesce(F.col("v.stateName"), F.col("stateStoreName")).alias("state_name"),
        F.col("v.stateVariableType").alias("state_type"),
    )


def _operator_for(spark: SparkSession, checkpoint: str, state_name: str) -> int:
    rows = (
        state_variables(spark, checkpoint)
        .filter(F.col("state_name") == state_name)
        .select("operator_id")
        .distinct()
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(
            f"expected one operator holding state {state_name!r} in {checkpoint}, found {len(rows)}"
        )
    return int(rows[0][0])


def read_state(
    spark: SparkSession,
    checkpoint: str,
    state_name: str,
    flatten: bool = True,
    batch_id: int | None = None,
) -> DataFrame:
    """Raw ``statestore`` rows (key, value or list_value, partition_id) of one
    named state variable, as of the last committed batch (or ``batch_id``)."""
    reader = (
        spark.read.format("statestore")
        .option("operatorId", str(_operator_for(spark, checkpoint, state_name)))
        .option("stateVarName", state_name)
    )
    if not flatten:
        reader = reader.option("flattenCollectionTypes", "false")
    if batch_id is not None:
        reader = reader.option("batchId", str(batch_id))
    return reader.load(checkpoint)


def read_value_state(spark: SparkSession, checkpoint: str, state_name: str, **kwargs) -> DataFrame:
    """One row per key: the key's first field as ``key`` and the value's first
    field as ``value``."""
    raw = read_state(spark, checkpoint, state_name, **kwargs)
    key_field = raw.schema["key"].dataType.fieldNames()[0]
    value_field = raw.schema["value"].dataType.fieldNames()[0]
    return raw.select(
        F.col(f"key.{key_field}").alias("key"), F.col(f"value.{value_field}").alias("value")
    )


def read_list_state(spark: SparkSession, checkpoint: str, state_name: str) -> DataFrame:
    """One row per key: ``key`` and ``items`` = the list's elements, ascending."""
    raw = read_state(spark, checkpoint, state_name, flatten=False)
    key_field = raw.schema["key"].dataType.fieldNames()[0]
    elem_field = raw.schema["list_value"].dataType.elementType.fieldNames()[0]
    return raw.select(
        F.col(f"key.{key_field}").alias("key"),
        F.array_sort(F.transform("list_value", lambda e: e[elem_field])).alias("items"),
    )


def state_inventory(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per (operator, state name): operator_id, state_name, num_keys,
    num_partitions (state partitions that hold at least one key)."""
    variables = state_variables(spark, checkpoint).collect()
    parts = []
    for var in variables:
        reader = spark.read.format("statestore").option("operatorId", var["operator_id"])
        if var["state_type"] is not None:
            reader = reader.option("stateVarName", var["state_name"])
        else:
            reader = reader.option("storeName", var["store_name"])
        rows = reader.load(checkpoint)
        parts.append(
            rows.agg(
                F.count_distinct(F.col("key")).alias("num_keys"),
                F.greatest(F.count_distinct("partition_id"), F.lit(1)).cast("int").alias("num_partitions"),
            ).select(
                F.lit(var["operator_id"]).alias("operator_id"),
                F.lit(var["state_name"]).alias("state_name"),
                "num_keys",
                "num_partitions",
            )
        )
    if not parts:
        schema = "operator_id string, state_name string, num_keys bigint, num_partitions int"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a checkpoint log folder with their batch id (the file name)."""
    lines = (
        spark.read.option("pathGlobFilter", "[0-9]*")
        .text(folder)
        .select(
            F.regexp_extract(F.input_file_name(), r"/([0-9]+)(\.compact)?$", 1).cast("bigint").alias("batch_id"),
            F.col("value").alias("line"),
        )
    )
    return lines


def committed_batches(spark: SparkSession, checkpoint: str) -> DataFrame:
    return _read_log(spark, f"{checkpoint}/commits").select("batch_id").distinct()


def check_log_version(spark: SparkSession, folder: str) -> None:
    """Refuse a log whose files start with an unknown layout version."""
    versions = (
        _read_log(spark, folder)
        .filter(F.col("line").startswith("v"))
        .select(F.regexp_extract("line", r"^(v[0-9]+)$", 1).alias("v"))
        .filter(F.col("v") != "")
        .distinct()
        .collect()
    )
    found = {row["v"] for row in versions}
    unknown = found - {SUPPORTED_LOG_VERSION}
    if unknown:
        raise ValueError(f"unsupported checkpoint log version {sorted(unknown)} in {folder}")


def consumed_files(spark: SparkSession, checkpoint: str, source_index: int = 0) -> DataFrame:
    """Paths a file source consumed in committed batches (one row per file)."""
    check_log_version(spark, f"{checkpoint}/offsets")
    check_log_version(spark, f"{checkpoint}/commits")
    check_log_version(spark, f"{checkpoint}/sources/{source_index}")
    entries = (
        _read_log(spark, f"{checkpoint}/sources/{source_index}")
        .filter(F.col("line").startswith("{"))
        .select(F.from_json("line", "path string, batchId bigint").alias("e"))
        .select("e.path", F.col("e.batchId").alias("batch_id"))
    )
    last_commit = committed_batches(spark, checkpoint).select(F.max("batch_id")).scalar()
    return entries.filter(F.col("batch_id") <= last_commit).select(_same_path(F.col("path")).alias("path")).distinct()


def _same_path(path):
    """One spelling for local file URIs (``file:/x`` and ``file:///x``)."""
    return F.regexp_replace(path, "^file:/+", "file:///")


def source_offsets_from_files(
    spark: SparkSession,
    checkpoint: str,
    schema,
    source_folder: str,
    position_cols=("topic", "partition", "offset"),
) -> DataFrame:
    """Highest consumed offset per (topic, partition): the rows of the files in
    ``source_folder`` that the checkpoint's file source consumed in committed
    batches. The consumed-file list is joined to the folder's rows by file
    path (a semi-join), so it never passes through the driver."""
    topic, partition, offset = position_cols
    rows = spark.read.schema(schema).parquet(source_folder).select(
        topic, partition, offset, _same_path(F.col("_metadata.file_path")).alias("_path")
    )
    consumed = consumed_files(spark, checkpoint).withColumnRenamed("path", "_path")
    return (
        rows.join(consumed, "_path", "left_semi")
        .groupBy(topic, partition)
        .agg(F.max(offset).alias(offset))
    )


def count_changes(spark: SparkSession, checkpoint: str, totals: str, key: str) -> DataFrame:
    """What each committed batch of a keyed count changed: batch_id, key, added, count.

    The state store forgets old batches. The totals table keeps each batch's new
    counts, which the same batch wrote from its state; batches that the checkpoint
    doesn't know as committed are left out."""
    last = committed_batches(spark, checkpoint).select(F.max("batch_id")).scalar()
    changes = spark.read.schema(f"{key} int, count long").parquet(f"{totals}/changes=*")
    batch = F.regexp_extract("_metadata.file_path", "/changes=([0-9]+)/", 1).cast("long")
    changes = changes.select(batch.alias("batch_id"), F.col(key).alias("key"), "count").where(F.col("batch_id") <= last)
    before = F.lag("count", 1, 0).over(Window.partitionBy("key").orderBy("batch_id"))
    return changes.select("batch_id", "key", (F.col("count") - before).alias("added"), "count")
