"""Checkpointed counting: restarts, replays and state read back."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from rivulet.streaming import broker_jobs as jobs
from rivulet.streaming import state_readers
from rivulet.streaming.audit import checkpoint_event_log
from rivulet.streaming.keyed_counts import run_running_count_by_state
from rivulet.streaming.upsert import read_latest

SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, ts timestamp, ts_type int"


def _records(spark, rows):
    return spark.createDataFrame(
        [(t, p, o, None, v, None, 1) for t, p, o, v in rows], SCHEMA
    ).withColumn("ts", F.timestamp_seconds(F.col("offset")))


def _batches():
    # Made-up broker messages: weights 5 (hot), 1 and bad values, with a
    # redelivered copy in a later file.
    w = lambda x: json.dumps({"weight": x}).encode()
    first = [("a", 0, 10, w(5)), ("a", 0, 11, w(1)), ("a", 1, 7, w(5)), ("a", 0, 12, b"{oops")]
    second = [("a", 0, 13, w(5)), ("a", 1, 8, w("5")), ("a", 0, 11, w(1)), ("a", 1, 9, None)]
    third = [("a", 0, 14, w(1.9)), ("a", 1, 10, w(5)), ("a", 0, 15, w(True))]
    return [first, second, third]


def _write_part(spark, rows, folder):
    _records(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def _check_laws(out):
    by_weight = {}
    for r in out:
        by_weight.setdefault(r.weight, []).append(r)
    for rows in by_weight.values():
        assert sorted(r.running_count for r in rows) == list(range(1, len(rows) + 1))
        per_partition = {}
        for r in sorted(rows, key=lambda r: r.running_count):
            per_partition.setdefault((r.topic, r.partition), []).append(r.offset)
        for offsets in per_partition.values():
            assert offsets == sorted(offsets)


def test_counts_continue_across_restart_and_replay(spark, workdir):
    source = os.path.join(workdir, "source")
    root = os.path.join(workdir, "job")
    parts = _batches()
    _write_part(spark, parts[0], source)
    _write_part(spark, parts[1], source)
    layout = jobs.run_weight_running_count(spark, source, root, max_files_per_trigger=1)
    # A stop after the sinks wrote the last batch but before it was committed.
    for checkpoint in (layout.count_checkpoint, layout.number_checkpoint):
        commits = os.path.join(checkpoint, "commits")
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        os.remove(os.path.join(commits, str(last)))
        os.remove(os.path.join(commits, f".{last}.crc"))
    _write_part(spark, parts[2], source)
    jobs.run_weight_running_count(spark, source, root, max_files_per_trigger=1)

    out = jobs.read_running_counts(spark, layout).collect()
    totals = {r.weight: r["count"] for r in read_latest(spark, layout.totals).collect()}
    assert totals == {5: 5, 1: 3}
    positions = [(r.topic, r.partition, r.offset) for r in out]
    assert len(positions) == len(set(positions)) == 8
    _check_laws(out)
    assert max(r.running_count for r in out if r.weight == 5) == 5
    assert max(r.running_count for r in out if r.weight == 1) == 3

    state = {r.key: r.value for r in state_readers.read_value_state(spark, layout.count_checkpoint, "count").collect()}
    assert state == {5: 5, 1: 3}

    quarantine = {(r.offset, r.reason) for r in jobs.read_quarantine(spark, layout).collect()}
    assert quarantine == {(12, "bad_json"), (9, "null_value")}

    inventory = state_readers.state_inventory(spark, layout.count_checkpoint).collect()
    assert [(r.state_name, r.num_keys) for r in inventory] == [("count", 2)]
    assert inventory[0].num_partitions >= 1
    seen = state_readers.state_inventory(spark, layout.decode_checkpoint).collect()
    assert [r.num_keys for r in seen] == [10]

    offsets = {(r.topic, r.partition): r.offset for r in state_readers.source_offsets_from_files(
        spark, layout.count_checkpoint, jobs.DECODED_WITH_STATUS, layout.decoded).collect()}
    assert offsets == {("a", 0): 15, ("a", 1): 10}

    events = checkpoint_event_log(spark, layout.count_checkpoint).collect()
    assert {e.event for e in events} == {"snapshot", "commit"}


def test_earlier_batch_state_and_unknown_layout(spark, workdir):
    source = os.path.join(workdir, "source")
    root = os.path.join(workdir, "job")
    parts = _batches()
    _write_part(spark, parts[0], source)
    layout = jobs.run_weight_running_count(spark, source, root, max_files_per_trigger=1)
    for part in parts[1:]:
        _write_part(spark, part, source)
    jobs.run_weight_running_count(spark, source, root, max_files_per_trigger=1)
    first = {r.key: r.value for r in state_readers.read_value_state(
        spark, layout.count_checkpoint, "count", batch_id=0).collect()}
    assert first == {5: 2, 1: 1}

    offsets_dir = os.path.join(layout.count_checkpoint, "offsets")
    name = max(n for n in os.listdir(offsets_dir) if n.isdigit())
    with open(os.path.join(offsets_dir, name)) as f:
        text = f.read()
    with open(os.path.join(offsets_dir, name), "w") as f:
        f.write(text.replace("v1", "v99", 1))
    os.remove(os.path.join(offsets_dir, f".{name}.crc"))
    with pytest.raises(ValueError, match="unsupported checkpoint log version"):
        state_readers.consumed_files(spark, layout.count_checkpoint).collect()


def test_value_and_list_state(spark, workdir):
    source = os.path.join(workdir, "source")
    for part in _batches():
        _write_part(spark, part, source)
    layout = jobs.CountLayout(os.path.join(workdir, "job"))
    jobs.run_decode(spark, source, layout, max_files_per_trigger=1)
    ck = os.path.join(workdir, "ck")
    jobs.run_count_and_times(spark, layout, ck, os.path.join(workdir, "sink"))
    values = {r.key: r.value for r in state_readers.read_value_state(spark, ck, "state").collect()}
    times = {r.key: r["items"] for r in state_readers.read_list_state(spark, ck, "times").collect()}
    assert values == {5: 5, 1: 3}
    assert times[1] == [11000, 14000, 15000]
    assert len(times[5]) == 5 and times[5] == sorted(times[5])


def test_audit_records_restores(spark, workdir):
    from rivulet.streaming.audit import run_audited

    source = os.path.join(workdir, "source")
    _write_part(spark, _batches()[0], source)
    ck, sink, audit = (os.path.join(workdir, n) for n in ("ck", "sink", "audit"))
    for _ in range(2):
        run_audited(spark, jobs.decode_stream(spark, source), ck, sink, audit)
    events = [(e.instance, e.event) for e in checkpoint_event_log(spark, ck, audit).collect()]
    assert ("source-0", "snapshot") in events and ("sink", "commit") in events
    assert ("source-0", "restore") in events and ("sink", "restore") in events


def test_sequence_stream(spark, workdir):
    from rivulet.sources.sequences import sequence_stream
    from rivulet.streaming.runner import start_stream

    query = start_stream(sequence_stream(spark, 5, cycle=3), os.path.join(workdir, "ck"), os.path.join(workdir, "out"),
                         processing_time="1 second")
    try:
        deadline = time.time() + 60
        while time.time() < deadline and len(query.recentProgress) < 2:
            time.sleep(0.5)
    finally:
        query.stop()
    lines = [r.line for r in spark.read.parquet(os.path.join(workdir, "out")).orderBy("seq").collect()]
    assert lines[:7] == ["1", "2", "3", "1", "2", "3", "1"]


def test_state_store_gets_one_row_per_block_of_a_hot_word(spark, workdir):
    source, root = os.path.join(workdir, "lines"), os.path.join(workdir, "job")
    schema = "line_id bigint, pos int, word string"

    def count(first, last):
        rows = [(i, p, "hot" if p < 3 else f"w{i % 2}") for i in range(first, last) for p in range(4)]
        spark.createDataFrame(rows[::-1], schema).repartition(3).write.mode("append").parquet(source)
        block = F.floor(F.col("line_id") / 10).cast("bigint")
        stream = spark.readStream.schema(schema).parquet(source)
        return run_running_count_by_state(stream, "word", ["line_id", "pos"], block, root).collect()

    count(0, 40)
    got = count(40, 60)
    for word, n in (("hot", 180), ("w0", 30), ("w1", 30)):
        ordered = sorted((r.line_id, r.pos, r.running_count) for r in got if r.word == word)
        assert [c for *_, c in ordered] == list(range(1, n + 1))
    sizes = spark.read.parquet(f"{root}/blocks").where("word = 'hot'")
    assert sorted(r["size"] for r in sizes.collect()) == [30] * 6
