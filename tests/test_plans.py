"""Plan checks: native jobs run no Python, push filters and pruned columns to
the scan, and partition every window."""

import re

import pytest

from rivulet.plans import broker, file_jobs, line_jobs, liveness_jobs, relational_jobs

NATIVE_JOBS = {
    "broker_decode": broker.broker_decode,
    "weight_running_count_batch": broker.weight_running_count_batch,
    "json_table_scan": file_jobs.json_table_scan,
    "nested_csv_decode": file_jobs.nested_csv_decode,
    "flat_csv_encode": file_jobs.flat_csv_encode,
    "socket_word_count_batch": line_jobs.socket_word_count_batch,
    "heavy_hitter_words": line_jobs.heavy_hitter_words,
    "heartbeat_gaps": liveness_jobs.heartbeat_gaps,
    "inactive_workers": liveness_jobs.inactive_workers,
    "users_jobs_join": relational_jobs.users_jobs_join,
}


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(NATIVE_JOBS))
def test_no_python_and_partitioned_windows(spark, sf_dir, name):
    plan = _plan(NATIVE_JOBS[name](spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for window in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        assert not window.strip().startswith(("specifiedwindowframe", "ASC", "DESC")), window


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = _plan(relational_jobs.users_jobs_join(spark, sf_dir))
    assert "(age#" in plan and "GreaterThan(age,30)" in plan and "GreaterThan(id,10)" in plan
    lines = file_jobs.folder_lines(spark, sf_dir, "accounts_csv")
    lines_plan = _plan(file_jobs.DECODERS["accounts_csv"](lines))
    assert "StringContains(path,/accounts_csv/)" in lines_plan
    pruned = _plan(broker.project_by_position(spark, sf_dir, (0, 2)))
    assert "ReadSchema: struct<topic:string,offset:bigint>" in pruned
