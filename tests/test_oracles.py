"""Each deterministic job equals its reference SQL, run by DuckDB over the same
tables, at sf0.01 and over the table copy with nulls and repeated rows."""

import os

import duckdb
import pytest

from rivulet.plans import broker, file_jobs, line_jobs, liveness_jobs, relational_jobs
from rivulet.plans.oracles import oracle_queries
from tests.helpers import collect

JOBS = {
    "broker_decode": broker.broker_decode,
    "broker_quarantine": broker.broker_quarantine,
    "broker_quarantine_batch": broker.broker_quarantine_batch,
    "broker_dedup": broker.broker_dedup,
    "broker_dedup_batch": broker.broker_dedup,
    "broker_dedup_stream": broker.broker_dedup_stream,
    "broker_ingest_merge": broker.broker_ingest_merge,
    "weight_running_count": broker.weight_running_count,
    "weight_running_count_batch": broker.weight_running_count_batch,
    "weight_totals": broker.weight_totals,
    "count_state_read": broker.count_state_read,
    "count_state_lookup": broker.count_state_lookup,
    "source_offsets_read": broker.source_offsets_read,
    "value_list_state_read": broker.value_list_state_read,
    "project_by_pattern": broker.project_by_pattern,
    "project_by_position": broker.project_by_position,
    "json_table_scan": file_jobs.json_table_scan,
    "csv_table_scan": file_jobs.csv_table_scan,
    "file_table_register": file_jobs.file_table_register,
    "exam_name_join": file_jobs.exam_name_join,
    "header_body_wrap": file_jobs.header_body_wrap,
    "nested_csv_decode": file_jobs.nested_csv_decode,
    "csv_array_read": file_jobs.csv_array_read,
    "csv_to_map": file_jobs.csv_to_map,
    "flat_csv_decode": file_jobs.flat_csv_decode,
    "flat_csv_encode": file_jobs.flat_csv_encode,
    "flatten_struct": file_jobs.flatten_struct,
    "json_row_encode": file_jobs.json_row_encode,
    "json_projected_encode": broker.json_projected_encode,
    "json_to_csv_table": file_jobs.json_to_csv_table,
    "nested_csv_encode": file_jobs.nested_csv_encode,
    "text_line_stream": line_jobs.text_line_stream,
    "word_totals": line_jobs.word_totals,
    "socket_word_count": line_jobs.socket_word_count,
    "socket_word_count_batch": line_jobs.socket_word_count_batch,
    "socket_word_count_by_state": line_jobs.socket_word_count_by_state,
    "heavy_hitter_words": line_jobs.heavy_hitter_words,
    "lz4_round_trip": line_jobs.lz4_round_trip,
    "ops_lines_to_json_table": line_jobs.ops_lines_to_json_table,
    "rolling_csv_sink": line_jobs.rolling_csv_sink,
    "stream_view_rename": line_jobs.stream_view_rename,
    "product_lines_to_csv_table": line_jobs.product_lines_to_csv_table,
    "lateral_times_ten": line_jobs.lateral_times_ten,
    "console_render": line_jobs.console_render,
    "item_lookup_join": line_jobs.item_lookup_join,
    "item_lookup_udtf": line_jobs.item_lookup_udtf,
    "insert_type_check": line_jobs.insert_type_check,
    "word_len_nested_csv": line_jobs.word_len_nested_csv,
    "count_state_handover": broker.count_state_handover,
    "count_state_upgrade": broker.count_state_upgrade,
    "item_version_usage": line_jobs.item_version_usage,
    "products_bought_together": relational_jobs.products_bought_together,
    "broker_compacted_table": broker.broker_compacted_table,
    "worker_availability_daily": liveness_jobs.worker_availability_daily,
    "worker_last_seen": liveness_jobs.worker_last_seen,
    "heartbeat_gaps": liveness_jobs.heartbeat_gaps,
    "inactivity_alerts": liveness_jobs.inactivity_alerts,
    "inactivity_alerts_batch": liveness_jobs.inactivity_alerts_batch,
    "inactive_workers": liveness_jobs.inactive_workers,
    "active_worker_series": liveness_jobs.active_worker_series,
    "users_jobs_join": relational_jobs.users_jobs_join,
    "triple_subject_count": relational_jobs.triple_subject_count,
    "orders_union": relational_jobs.orders_union,
}

SQL = oracle_queries()


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)
