"""Results follow the table they are computed from, and jobs run from any folder."""

import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

import rivulet
from rivulet.plans import broker, file_jobs
from rivulet.streaming import upgrade

RECORDS = "topic string, partition int, offset bigint, key binary, value binary, ts timestamp, ts_type int"


def _write(spark, folder, values, mode="overwrite"):
    # Made-up broker messages, one for each payload.
    first = 100 if mode == "append" else 0
    rows = [("t", 0, first + i, None, v.encode(), None, 0) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, RECORDS).withColumn("ts", F.timestamp_seconds("offset"))
    records.coalesce(1).write.mode(mode).parquet(f"{folder}/broker_records.parquet")


def _totals(spark, folder):
    return {r.weight: r["count"] for r in broker.weight_totals(spark, folder).collect()}


def test_totals_follow_a_rewritten_table(spark, workdir):
    _write(spark, workdir, ['{"weight": 1}', '{"weight": 2}'])
    assert _totals(spark, workdir) == {1: 1, 2: 1}
    root = broker.counted_layout(spark, workdir).root
    _write(spark, workdir, ['{"weight": 2}'], "append")
    assert _totals(spark, workdir) == {1: 1, 2: 2}
    assert broker.counted_layout(spark, workdir).root == root
    _write(spark, workdir, ['{"weight": 7}'] * 3)
    assert _totals(spark, workdir) == {7: 3}
    assert broker.broker_quarantine(spark, workdir).count() == 0


def test_the_last_of_repeated_json_names_counts(spark, workdir):
    _write(spark, workdir, ['{"weight": 2, "note": "a", "note": "b"}', '{"weight": 2, "weight": 3}', '{"weight": 2, "weight": {}'])
    assert _totals(spark, workdir) == {2: 1, 3: 1}
    assert [r.reason for r in broker.broker_quarantine_batch(spark, workdir).collect()] == ["bad_json"]


def test_registered_tables_hold_what_the_scans_do(spark, workdir):
    # Made-up lines; the first three of each folder fit its schema.
    accounts = ["1,a", "-2,", '3,"x, ""y"""', "4,b,more", "five,c", "6"]
    words = ['{"c1": null}', '{"c1": {"word": "w"}, "word_len": 1}', "{}", '{"word_len": "1"}', '{"c1": 5}', '{"word_len": 1} x']
    rows = [(f"/data/{folder}/f", i, line) for folder, lines in (("accounts_csv", accounts), ("words_json", words)) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "path string, line_no long, line string").write.parquet(f"{workdir}/file_lines.parquet")
    counts = {r.table_name: r.n_rows for r in file_jobs.file_table_register(spark, workdir).collect()}
    assert counts == {"accounts": file_jobs.csv_table_scan(spark, workdir).count(), "words": file_jobs.json_table_scan(spark, workdir).count()}
    assert counts == {"accounts": 3, "words": 3}
    assert sorted(tuple(r) for r in spark.table("accounts").collect()) == sorted(tuple(r) for r in file_jobs.csv_table_scan(spark, workdir).select("id", "name").collect())


def test_stateful_streams_run_from_any_folder(spark, workdir):
    _write(spark, workdir, ['{"weight": 4}'] * 2)
    source = os.path.dirname(os.path.dirname(rivulet.__file__))
    code = f"""
import sys
sys.path.insert(0, {source!r})
from rivulet.plans import broker
from rivulet.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
print([tuple(r) for r in broker.weight_totals(spark, {workdir!r}).collect()])
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    os.mkdir(f"{workdir}/empty")
    run = subprocess.run([sys.executable, "-c", code], cwd=f"{workdir}/empty", env=env, capture_output=True, text=True, timeout=300)
    assert json.loads(run.stdout.replace("(", "[").replace(")", "]")) == [[4, 2]], run.stderr[-2000:]


def test_versions_of_a_count_run_in_one_environment(spark, workdir, monkeypatch):
    shipped = []
    monkeypatch.setattr(upgrade, "ship_package", lambda session: shipped.append("package"))
    monkeypatch.setattr(upgrade, "partial_counts", lambda rows, *names: shipped.append("query") or rows.selectExpr("weight", "1L AS rows", "ts_us"))
    monkeypatch.setattr(upgrade, "run_stream", lambda *args: None)
    spark.range(1).selectExpr("1 AS weight", "now() AS ts").write.parquet(f"{workdir}/arrived/part=1")
    upgrade.run_version(spark, f"{workdir}/arrived", workdir, upgrade.first_version())
    assert shipped == ["package", "query"]
