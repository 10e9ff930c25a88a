"""The running count over its life: figures per batch, handover, upgrade, replay."""

import hashlib
import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rivulet.session import session_conf
from rivulet.streaming import broker_jobs as jobs
from rivulet.streaming import handover, upgrade
from rivulet.streaming.processors import KeyCounter, partial_counts
from rivulet.streaming.progress import read_progress
from rivulet.streaming.replay import replay_quarantine
from rivulet.streaming.state_readers import count_changes
from rivulet.streaming.upsert import read_latest, write_snapshot
from rivulet.operators import broker as ops

SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, ts timestamp, ts_type int"


def _records(spark, positions):
    # Made-up broker messages: (partition, offset, weight).
    rows = [("t", p, o, None, json.dumps({"weight": w}).encode(), None, 0) for p, o, w in positions]
    return spark.createDataFrame(rows, SCHEMA).withColumn("ts", F.timestamp_seconds("offset"))


FIRST = [(0, 1, 5), (0, 2, 5), (0, 3, 7), (1, 1, 5), (2, 9, 8)]
SECOND = [(0, 4, 5), (0, 2, 5), (1, 5, 9), (1, 6, 9), (2, 9, 8)]
TOTALS = {5: 4, 7: 1, 8: 1, 9: 2}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("records"))
    for part in (FIRST, SECOND):
        _records(spark, part).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _digest(folder):
    digest = hashlib.sha256()
    for root, _, names in sorted(os.walk(folder)):
        for name in sorted(names):
            digest.update(name.encode() + open(os.path.join(root, name), "rb").read())
    return digest.hexdigest()


@pytest.mark.parametrize("stops, saved", [([(0, 2), (1, 3)], 3), ([(0, 0), (1, 99), (2, 9)], 4)])
def test_handover_counts_every_record_once(spark, source, workdir, stops, saved):
    stops = spark.createDataFrame([("t", p, o) for p, o in stops], "topic string, partition int, offset long")
    old = handover.run_count_until(spark, source, f"{workdir}/old", stops)
    before = _digest(old.count_checkpoint)
    new = handover.run_taken_over_count(spark, source, old, f"{workdir}/new")
    report = {r.weight: r for r in handover.handover_report(spark, new).collect()}
    assert {w: r["count"] for w, r in report.items()} == TOTALS
    assert all(r.saved_count + r.new_count == r["count"] for r in report.values())
    assert sum(r.saved_count for r in report.values()) == saved
    assert _digest(old.count_checkpoint) == before


def test_figures_and_changes_of_every_batch_outlast_restarts(spark, workdir):
    folder = f"{workdir}/records"
    for part in (FIRST, SECOND):
        _records(spark, part).coalesce(1).write.mode("append").parquet(folder)
        layout = jobs.run_weight_running_count(spark, folder, f"{workdir}/job")
    batches = read_progress(spark, layout.progress).orderBy("batch_id").collect()
    assert [r.input_rows for r in batches] == [5, 5]
    assert all(r.processing_ms >= 0 for r in batches) and [r.state_rows for r in batches] == [5, 8]
    changes = count_changes(spark, layout.count_checkpoint, layout.totals, "weight").orderBy("batch_id", "key").collect()
    assert [(r.key, r.added, r["count"]) for r in changes] == [(5, 3, 3), (7, 1, 1), (8, 1, 1), (5, 1, 4), (9, 2, 2)]


def test_count_state_has_no_more_partitions_than_tasks_at_once(spark, source, workdir):
    cores = spark.sparkContext.defaultParallelism
    with session_conf(spark, {"spark.sql.shuffle.partitions": str(cores + 3)}):
        layout = jobs.run_weight_running_count(spark, source, f"{workdir}/job")
    partitions = [n for n in os.listdir(f"{layout.count_checkpoint}/state/0") if n.isdigit()]
    assert len(partitions) == cores
    assert {r.weight: r["count"] for r in read_latest(spark, layout.totals).collect()} == TOTALS


def test_hot_keys_are_counted_before_the_shuffle(spark):
    rows = spark.range(50_000).selectExpr("if(id % 10 = 0, null, cast(id % 3 as int)) AS weight", "id AS at", "id AS other")
    counted = partial_counts(rows.coalesce(1), "weight", "at").collect()
    assert len(counted) <= 4 * 5  # batches hold 10,000 rows
    totals = {}
    for r in counted:
        n, last = totals.get(r.weight, (0, 0))
        totals[r.weight] = n + r["rows"], max(last, r.at)
    assert totals == {r.weight: (r.n, r.last) for r in rows.groupBy("weight").agg(F.count("*").alias("n"), F.max("at").alias("last")).collect()}
    assert partial_counts(rows.limit(0), "weight").count() == 0


def test_upgrade_keeps_counts_and_refuses_other_types(spark, workdir):
    def land(rows, part):
        upgrade.land_usable(_records(spark, rows), lambda r: r, f"{workdir}/arrived", part)

    class TextCounter(KeyCounter):
        def init(self, handle):
            self.count = handle.getValueState("count", "count string")

    land(FIRST, 1)
    upgrade.run_version(spark, f"{workdir}/arrived", workdir, upgrade.first_version())
    land([(0, 4, 5), (1, 5, 9), (1, 6, 9)], 2)
    with pytest.raises(StreamingQueryException):
        upgrade.run_version(spark, f"{workdir}/arrived", workdir, TextCounter("weight"))
    for _ in range(2):
        upgrade.run_version(spark, f"{workdir}/arrived", workdir, upgrade.second_version())
    state = {r.weight: (r["count"], r.last_ts and r.last_ts.second) for r in upgrade.read_dated_counts(spark, workdir).collect()}
    assert state == {5: (4, 4), 7: (1, None), 8: (1, None), 9: (2, 6)}


def test_replay_moves_what_fits_now_once(spark, workdir):
    wide = {1: 2**31, 2: -(2**63), 3: 2**63 - 1, 4: 2**63, 5: 3.5e9, 6: 12, 7: "9223372036854775807"}
    records = _records(spark, [(0, o, w) for o, w in wide.items()])
    decoded = ops.decode_records(records)
    write_snapshot(ops.usable(decoded).withColumn("weight", F.col("weight").cast("bigint")), 0, f"{workdir}/decoded")
    write_snapshot(ops.quarantined(decoded), 0, f"{workdir}/quarantine")
    report = {r.offset: (r.recovered, r.weight) for r in replay_quarantine(records, f"{workdir}/decoded", f"{workdir}/quarantine").collect()}
    assert report == {1: (True, 2**31), 2: (True, -(2**63)), 3: (True, 2**63 - 1), 4: (False, None), 5: (True, 3_500_000_000), 7: (True, 2**63 - 1)}
    assert replay_quarantine(records, f"{workdir}/decoded", f"{workdir}/quarantine").count() == 1
    assert sorted(r.offset for r in read_latest(spark, f"{workdir}/decoded").collect()) == [1, 2, 3, 5, 6, 7]
    assert [r.offset for r in read_latest(spark, f"{workdir}/quarantine").collect()] == [4]


def test_copies_are_dropped_before_decoding(spark, source):
    plan = jobs.decode_stream(spark, source)._jdf.queryExecution().analyzed().toString()
    assert plan.index("parse_json") < plan.index("Deduplicate")  # the last step stands first
