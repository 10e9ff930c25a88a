"""Jobs over broker records: decode, quarantine, de-duplicate, count per
weight with checkpointed state, and read that state back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.formats.json_rows import to_json_keep_nulls
from rivulet.operators import broker as ops
from rivulet.operators.projection import columns_matching, project_by_pattern as by_pattern
from rivulet.operators.projection import project_by_position as by_position
from rivulet.operators.running import position_blocks, running_count
from rivulet.session import scratch_path
from rivulet.sources.tables import file_stamps, read_table, table_path
from rivulet.streaming import broker_jobs as jobs
from rivulet.streaming import handover, state_readers, upgrade
from rivulet.streaming.progress import read_progress
from rivulet.streaming.replay import replay_quarantine
from rivulet.streaming.upsert import read_latest, write_snapshot

# Weights looked up in the count state by ``count_state_lookup`` by default:
# a hot weight, zero, a repeated key and keys unlikely to be held.
DEFAULT_LOOKUP_KEYS = [5, 0, 1, 5, 7, 2147483647, -2147483648]
# Fields chosen by ``json_projected_encode`` by default (0-based positions).
DEFAULT_PROJECTED = [0, 2, 5]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "broker_records")


def decoded_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct position decoded, with its quarantine reason (null if usable).

    Decoding runs before the de-duplicating shuffle, so the shuffle carries
    small decoded columns and payloads of unusable records only."""
    return ops.distinct_positions(ops.decode_records(records(spark, data_dir)))


def broker_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable records decoded into typed columns, one per distinct position."""
    return ops.usable(decoded_positions(spark, data_dir))


def broker_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable records, once per position, with the first reason that applies,
    as written to the quarantine table by the counting pipeline's decode stream."""
    return jobs.read_quarantine(spark, counted_layout(spark, data_dir))


def broker_quarantine_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same records computed from the whole table in one batch job."""
    return ops.quarantined(decoded_positions(spark, data_dir))


def broker_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All input columns, one row per distinct (topic, partition, offset)."""
    return ops.distinct_positions(records(spark, data_dir))


def broker_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same as a checkpointed stream; seen positions live in the state store."""
    from rivulet.plans.stream_support import run_to_table
    from rivulet.sources.schemas import BROKER_RECORDS
    from rivulet.sources.tables import stream_table

    deduped = ops.distinct_positions(stream_table(spark, data_dir, "broker_records"))
    return run_to_table(deduped, "broker_dedup", schema=BROKER_RECORDS)


def weight_running_count_batch(spark: SparkSession, data_dir: str, block_width: int = 65536) -> DataFrame:
    """Running count per weight over the whole table in one batch job, with
    weights split into offset blocks so a hot weight spreads over many tasks."""
    usable = broker_decode(spark, data_dir).select("topic", "partition", "offset", "weight")
    return running_count(
        usable,
        ["weight"],
        ["topic", "partition", "offset"],
        position_blocks("offset", block_width, prefix=["topic", "partition"]),
    ).select("topic", "partition", "offset", "weight", "running_count")


# ------------------------------------------------------------ streaming counts

_RUNS: dict[tuple[str, str], tuple[str, dict]] = {}


def counted_layout(spark: SparkSession, data_dir: str) -> jobs.CountLayout:
    """Bring the checkpointed counting pipeline up to date with the table.

    It keeps one folder per application and data folder, so a call counts only
    the files that arrived since the one before. If a file it counted has changed
    or is gone, the table was rewritten and the count starts anew."""
    source = table_path(data_dir, "broker_records")
    files = file_stamps(spark, source)
    key = (spark.sparkContext.applicationId, data_dir)
    root, counted = _RUNS.get(key, (None, {}))
    if root is None or not counted.items() <= files.items():
        root = scratch_path(spark, "weight_count")
    _RUNS[key] = root, files
    return jobs.run_weight_running_count(spark, source, root)


def weight_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n-th counted record of each weight numbered n, by the checkpointed
    counting pipeline (see ``rivulet.streaming.broker_jobs``)."""
    layout = counted_layout(spark, data_dir)
    return jobs.read_running_counts(spark, layout)


def weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted records per weight, from the table the counting stream upserts
    after every micro-batch."""
    layout = counted_layout(spark, data_dir)
    return read_latest(spark, layout.totals).select("weight", "count")


def count_state_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-weight ``count`` state of the running count's checkpoint."""
    layout = counted_layout(spark, data_dir)
    return state_readers.read_value_state(spark, layout.count_checkpoint, "count").select(
        "key", F.col("value").alias("count")
    )


def count_state_lookup(spark: SparkSession, data_dir: str, keys: Sequence[int] = tuple(DEFAULT_LOOKUP_KEYS)) -> DataFrame:
    """Current counts of chosen weights, read from the running job's state as
    of its last committed batch; absent keys give no row."""
    wanted = spark.createDataFrame([(int(k),) for k in keys], "key int")
    return count_state_read(spark, data_dir).join(wanted.distinct(), "key", "left_semi")


def source_offsets_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest consumed offset per topic partition, from the running count's
    checkpoint: the files its source consumed in committed batches."""
    layout = counted_layout(spark, data_dir)
    return state_readers.source_offsets_from_files(
        spark, layout.count_checkpoint, jobs.DECODED_WITH_STATUS, layout.decoded
    )


def count_state_handover(spark: SparkSession, data_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """The weight count stopped at ``stops`` (topic, partition, offset; by default
    half-way) and handed over to a new job that counts the rest."""
    source, root = table_path(data_dir, "broker_records"), scratch_path(spark, "handover")
    stops = handover.middle_offsets(records(spark, data_dir)) if stops is None else stops
    old = handover.run_count_until(spark, source, f"{root}/old", stops)
    return handover.handover_report(spark, handover.run_taken_over_count(spark, source, old, f"{root}/new"))


def count_state_upgrade(spark: SparkSession, data_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """The weight count stopped at ``stops`` (by default half-way) and resumed from
    the same checkpoint by a version that also keeps each weight's latest time."""
    raw, root = records(spark, data_dir), scratch_path(spark, "upgrade")
    stops = handover.middle_offsets(raw) if stops is None else stops
    upgrade.land_usable(raw, handover.up_to(stops), f"{root}/arrived", 1)
    upgrade.run_version(spark, f"{root}/arrived", root, upgrade.first_version())
    upgrade.land_usable(raw, handover.beyond(stops), f"{root}/arrived", 2)
    upgrade.run_version(spark, f"{root}/arrived", root, upgrade.second_version())
    return upgrade.read_dated_counts(spark, root)


def weight_stream_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows, duration and state size of every micro-batch in which the
    counting pipeline took in records. The state is that of its first stream, which
    remembers the positions it has seen."""
    return read_progress(spark, counted_layout(spark, data_dir).progress)


def count_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much each micro-batch of the count changed each weight's count."""
    layout = counted_layout(spark, data_dir)
    return state_readers.count_changes(spark, layout.count_checkpoint, layout.totals, "weight")


def state_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stateful operators of the running count's checkpoint, their state names
    and key counts."""
    layout = counted_layout(spark, data_dir)
    return state_readers.state_inventory(spark, layout.count_checkpoint)


def value_list_state_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value state ``state`` and list state ``times`` of one checkpoint, one
    row per weight."""
    layout = counted_layout(spark, data_dir)
    root = scratch_path(spark, "count_and_times")
    checkpoint = f"{root}/checkpoint"
    jobs.run_count_and_times(spark, layout, checkpoint, f"{root}/table")
    values = state_readers.read_value_state(spark, checkpoint, "state")
    times = state_readers.read_list_state(spark, checkpoint, "times").withColumnRenamed("items", "times")
    return values.join(times, "key", "full_outer").select(
        "key",
        F.col("value").cast("int").alias("value"),
        F.coalesce("times", F.array().cast("array<bigint>")).alias("times"),
    )


def broker_compacted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest value of each key in its topic partition, from a table that the
    stream of records keeps current. A record without a value deletes its key."""
    root = scratch_path(spark, "compacted")
    jobs.run_compaction(spark, table_path(data_dir, "broker_records"), root)
    return jobs.read_compacted(spark, root)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each quarantined record when they were decoded again with
    64-bit weights."""
    root = scratch_path(spark, "replay")
    decoded = decoded_positions(spark, data_dir)
    write_snapshot(ops.usable(decoded).withColumn("weight", F.col("weight").cast("bigint")), 0, f"{root}/decoded")
    write_snapshot(ops.quarantined(decoded), 0, f"{root}/quarantine")
    return replay_quarantine(records(spark, data_dir), f"{root}/decoded", f"{root}/quarantine")


def broker_ingest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records merged by position into a target table; run twice over
    the same input to show that reruns add nothing."""
    from rivulet.streaming.merge import run_ingest_merge

    root = scratch_path(spark, "ingest_merge")
    source = table_path(data_dir, "broker_records")
    for run in range(2):
        run_ingest_merge(spark, source, f"{root}/checkpoint-{run}", f"{root}/target", f"{root}/quarantine")
    return spark.read.schema(jobs.DECODED_SCHEMA).parquet(f"{root}/target").select(*ops.DECODED_COLUMNS)


def broker_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery figures of every topic partition."""
    return ops.delivery_audit(records(spark, data_dir))


def station_weight_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and total weight per hour, station and unit, from a stream whose
    table late records still revise."""
    table = jobs.run_hourly_weights(spark, table_path(data_dir, "broker_records"), scratch_path(spark, "hourly_weights"))
    return read_latest(spark, table)


# ------------------------------------------------------------ projections


def json_projected_encode(
    spark: SparkSession,
    data_dir: str,
    positions: Sequence[int] | None = tuple(DEFAULT_PROJECTED),
    patterns: Sequence[str] | None = None,
) -> DataFrame:
    """Chosen fields of each decoded record as JSON (nulls written), chosen by
    0-based positions or, when ``patterns`` is given, by name patterns."""
    decoded = broker_decode(spark, data_dir)
    if patterns is not None:
        chosen = columns_matching(decoded.columns, list(patterns))
    else:
        chosen = by_position(decoded, list(positions)).columns
    return decoded.select(
        "topic", "partition", "offset", to_json_keep_nulls(F.struct(*chosen)).alias("json")
    )


def project_by_pattern(spark: SparkSession, data_dir: str, patterns: Sequence[str] = ("t.*", "offset")) -> DataFrame:
    """Columns of broker records whose names fully match a pattern."""
    return by_pattern(records(spark, data_dir), list(patterns))


def project_by_position(spark: SparkSession, data_dir: str, positions: Sequence[int] = (0, 2)) -> DataFrame:
    """Columns of broker records chosen by 0-based position."""
    return by_position(records(spark, data_dir), list(positions))


def checkpoint_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore, snapshot and commit notifications of the decode stream, run
    over the table and then resumed once from its checkpoint."""
    from rivulet.streaming.audit import checkpoint_event_log as event_log
    from rivulet.streaming.audit import run_audited

    root = scratch_path(spark, "audited_decode")
    source = table_path(data_dir, "broker_records")
    for _ in range(2):
        run_audited(spark, jobs.decode_stream(spark, source), f"{root}/checkpoint", f"{root}/table", f"{root}/audit")
    return event_log(spark, f"{root}/checkpoint", f"{root}/audit")
