"""Delivery audit, hourly totals, table reconciliation and converting inserts,
held against plain Python over the same rows."""

from collections import Counter, defaultdict
from datetime import timezone

from rivulet.plans import broker, file_jobs, line_jobs
from rivulet.sources.tables import read_table
from rivulet.streaming.broker_jobs import run_hourly_weights
from rivulet.streaming.upsert import read_latest


def test_delivery_audit(spark, sf_dir, monkeypatch):
    monkeypatch.setattr("rivulet.operators.broker.AUDIT_BLOCK", 100)
    groups = defaultdict(list)
    for r in read_table(spark, sf_dir, "broker_records").select("topic", "partition", "offset", "ts").collect():
        groups[r.topic, r.partition].append((r.offset, r.ts))
    bad = Counter((r.topic, r.partition) for r in broker.broker_quarantine_batch(spark, sf_dir).collect())
    want = {}
    for key, rows in groups.items():
        latest, lags = None, []
        for offset, ts in sorted(set(rows)):
            if latest and ts < latest:
                lags.append((latest - ts).total_seconds())
            latest = max(latest or ts, ts)
        offsets = {o for o, _ in rows}
        low, high = min(offsets), max(offsets)
        want[key] = (len(offsets), len(rows) - len(offsets), low, high, high - low + 1 - len(offsets), len(lags), max(lags, default=None), bad[key])
    assert {(r[0], r[1]): tuple(r)[2:] for r in broker.broker_delivery_audit(spark, sf_dir).collect()} == want


def test_late_records_revise_their_hour(spark, sf_dir, tmp_path):
    source = str(tmp_path / "source")
    records = read_table(spark, sf_dir, "broker_records")
    for part in ("offset % 3 = 0", "offset % 3 <> 0", "offset % 7 = 0"):  # the last part is redelivered
        records.where(part).coalesce(1).write.mode("append").parquet(source)
        table = run_hourly_weights(spark, source, str(tmp_path / "job"))
    want = defaultdict(lambda: [0, 0])
    for r in broker.broker_decode(spark, sf_dir).collect():
        hour = r.ts.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)
        want[hour, r.station, r.unit][0] += 1
        want[hour, r.station, r.unit][1] += r.weight
    got = read_latest(spark, table).collect()
    assert len(got) == len(want)
    assert {(r.hour.astimezone(timezone.utc), r.station, r.unit): [r.readings, r.total_weight] for r in got} == want


def test_tables_are_reconciled(spark, sf_dir):
    def rows(df):
        return Counter(((r.c1 and r.c1.word) or None, (r.c1 and r.c1.upper_word) or None, r.word_len) for r in df.collect())

    a, b = rows(file_jobs.json_table_scan(spark, sf_dir)), rows(file_jobs.nested_csv_decode(spark, sf_dir))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in file_jobs.nested_table_reconcile(spark, sf_dir).collect()}
    assert got == {k: (a[k], b[k]) for k in a | b if a[k] != b[k]}


def test_insert_converts_by_position(spark, tmp_path):
    rows = [(i, "products", None, x) for i, x in enumerate(["1 ann", "-2 ", "3  x", "x y", "4", "5 Ü more"])]
    schema = "line_id long, channel string, received_at timestamp, line string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/socket_lines.parquet")
    got = {r.line_id: (tuple(r.c1), tuple(r.c2)) for r in line_jobs.insert_with_cast(spark, str(tmp_path)).collect()}
    assert got == {0: (("ann", "1"), (1,)), 2: (("", "3"), (3,)), 5: (("Ü", "5"), (5,))}
