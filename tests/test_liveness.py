import datetime as dt
import os
import random

import numpy as np
from pyspark.sql import functions as F

from rivulet.operators import liveness
from rivulet.sources.schemas import HEARTBEATS
from rivulet.sources.tables import stream_parquet
from rivulet.streaming.liveness_jobs import run_silence_alerts, silence_alerts
from rivulet.streaming.processors import joined_runs

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _beats(spark, rows):
    # Made-up heartbeat receipts: (worker, seconds after T0).
    data = [(w, "h", T0 + dt.timedelta(seconds=s), None) for w, s in rows]
    return spark.createDataFrame(data, "worker string, host string, received_at timestamp, sent_at timestamp")


def _instants(spark, seconds):
    return spark.createDataFrame([(T0 + dt.timedelta(seconds=s),) for s in seconds], "check_at timestamp")


def test_inactive_example(spark):
    hb = _beats(spark, [("w1", 0), ("w1", 10), ("w1", 20), ("w2", 0), ("w2", 25), ("w2", 25)])
    out = liveness.inactive_at(hb, _instants(spark, [10, 20, 30, 40]), 10)
    got = sorted(((r.check_at - T0).seconds, r.worker, r.silent_seconds) for r in out.collect())
    assert got == [(20, "w2", 20.0), (40, "w1", 20.0), (40, "w2", 15.0)]


def test_series_and_silences(spark):
    hb = _beats(spark, [("w1", 0), ("w1", 10), ("w1", 20), ("w2", 0), ("w2", 25), ("w3", 5000)])
    series = liveness.activity_series(hb, _instants(spark, [-5, 10, 20, 30, 40, 7200]), 10)
    got = sorted(((r.check_at - T0).total_seconds(), r.active, r.inactive) for r in series.collect())
    assert got == [(-5, 0, 0), (10, 2, 0), (20, 1, 1), (30, 2, 0), (40, 0, 2), (7200, 0, 3)]
    alerts = sorted(
        (r.worker, (r.silent_from - T0).seconds, r.resumed_at is None) for r in liveness.silences(hb, 10).collect()
    )
    assert alerts == [("w1", 20, True), ("w2", 0, False), ("w2", 25, True)]


def test_gap_summary_and_quantiles(spark):
    hb = _beats(spark, [("w", s) for s in [0, 10, 20, 45, 45, 55]] + [("solo", 3)])
    summary = {r.worker: r for r in liveness.gap_summary(hb, 10).collect()}
    assert summary["w"].beats == 5 and summary["w"].longest_gap_seconds == 25.0 and summary["w"].silences == 1
    assert summary["solo"].longest_gap_seconds is None and summary["solo"].silences == 0
    q = {r.worker: r for r in liveness.gap_quantiles(hb).collect()}
    assert q["w"].gaps == 4 and q["w"].p50_seconds == 10.0 and q["w"].p99_seconds == 25.0
    assert "solo" not in q


def test_last_seen_text(spark):
    hb = _beats(spark, [("w", 1.7), ("W", 0)])
    out = {r.worker: r.last_seen_text for r in liveness.last_seen(hb).collect()}
    assert out == {"w": "2026-03-02 00:00:01", "W": "2026-03-02 00:00:00"}
    assert hb.select(F.count("*")).first()[0] == 2


def _silent(alerts):
    return sorted((r.worker, (r.silent_from - T0).total_seconds(), r.resumed_at and (r.resumed_at - T0).total_seconds()) for r in alerts.where("worker = 'w'").collect())


def test_late_receipts_revise_streamed_alerts_across_restarts(spark, workdir):
    rng = random.Random(4)
    # Made-up receipts in four files, hours and days late, with repeats.
    late = [[("w", 0), ("w", 18_000), ("w", 18_001)], [("w", 3600), ("w", 18_000)], [("w", 18_006), ("w", 17_995)], [("w", 3605), ("w", 3611)]]
    for worker in ("a", "b"):
        spread = sorted(rng.choice([0, 90_000, 400_000]) + rng.randrange(900) for _ in range(160))
        for at in spread:
            late[rng.randrange(4)].append((worker, at))
    source, checkpoint, table = (os.path.join(workdir, n) for n in ("hb", "ck", "table"))
    for n, part in enumerate(late):
        _beats(spark, part).coalesce(1).write.mode("append").parquet(source)
        run_silence_alerts(stream_parquet(spark, source, HEARTBEATS), checkpoint, table, 10)
        if n == 1:
            assert _silent(silence_alerts(spark, table, 10))[:2] == [("w", 0.0, 3600.0), ("w", 3600.0, 18_000.0)]
    everything = _beats(spark, [b for part in late for b in part])
    got = [tuple(map(str, r)) for r in silence_alerts(spark, table, 10).collect()]
    assert sorted(got) == sorted(tuple(map(str, r)) for r in liveness.silences(everything, 10).collect())


def test_runs_of_receipts():
    rng = np.random.default_rng(1)
    for _ in range(50):
        at = rng.integers(0, 300, 40)
        runs = joined_runs(np.column_stack([at, at]), 10)
        gaps = np.flatnonzero(np.diff(np.sort(at)) > 10)
        assert (runs[:-1, 1] == np.sort(at)[gaps]).all() and (runs[1:, 0] == np.sort(at)[gaps + 1]).all()
