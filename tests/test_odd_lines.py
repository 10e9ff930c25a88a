"""Odd but valid lines: long quoted cells, separator runs, carriage returns,
text after a JSON value, and rows that a format cannot hold."""

import json
import time

import pytest
from pyspark.sql import functions as F

from rivulet.formats import csv_cells, word_rows
from rivulet.functions import json_values, text
from rivulet.plans import file_jobs, line_jobs
from rivulet.streaming import broker_jobs, merge, upsert


def column(spark, values, expr, kind="string"):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {kind}")
    return [r[1] for r in rows.select("i", expr.alias("y")).orderBy("i").collect()]


def test_long_quoted_cells_and_separator_runs_are_linear(spark):
    start = time.time()
    quoted = '"' + 'x,""' * 25_000 + '"'
    cells = csv_cells.split_cells(F.col("x"))
    got = column(spark, [quoted + ",b"], F.transform(cells, csv_cells.unquote))
    assert got == [['x,"' * 25_000, "b"]]
    assert column(spark, ["ab" + "-" * 100_000 + "c"], text.word_tokens(F.col("x"))) == [["ab", "c"]]
    assert time.time() - start < 20


def test_delimiters_inside_quotes_stay(spark):
    lines = ['a,"b,c",\x01', '"a""",b', '"a"b,c', 'a",b', "", ",,"]
    cells = csv_cells.split_cells(F.col("x"))
    assert column(spark, lines, F.transform(cells, csv_cells.unquote))[:2] == [["a", "b,c", "\x01"], ['a"', "b"]]
    assert column(spark, lines, csv_cells.all_well_formed(cells)) == [True, True, False, False, True, True]


def test_line_ends_are_not_ignored(spark):
    assert column(spark, ["2\r", "2\n", "-7", "+7"], text.strict_int(F.col("x"))) == [None, None, -7, None]
    assert column(spark, ["1 add \r", "a b  ", "", "  "], text.space_fields(F.col("x"))) == [["1", "add", "\r"], ["a", "b"], [""], []]


def test_exactly_one_json_object(spark):
    json_values.accept_repeated_names(spark)
    good = ['{"w":3}', ' {"w":3}\n', '{"w":1,"w":2}']
    bad = ['{"w":3} junk', '{"w":3}{"w":4}', '{"w":3}} {', '{"w":3},"check":1}', "", "[1]", '{"w":3', '{"w":3},"x":1', '{"w":3},{"w":4}', '{"w":3}],[1']
    found = column(spark, good + bad, json_values.object_fields(F.col("x"), ["w"]).isNotNull())
    assert found == [True] * len(good) + [False] * len(bad)
    lines = spark.createDataFrame([("/t/words_json/a", 1, '{"word_len":1} x')], "path string, line_no long, line string")
    assert word_rows.decode_word_json(lines).first().reason == "not_json_object"


def test_doubles_of_any_size_come_back(spark):
    values = [1.5e-20, 0.00012345678901234567, 1e300, -2.5e-320, 3.0, 1.2345678e8, -0.001]
    written = column(spark, values, word_rows._plain_number(F.col("x")), "double")
    assert [float(t) for t in written] == values and not any("E" in t for t in written)


@pytest.mark.parametrize("folder", sorted(file_jobs.DECODERS))
def test_usable_and_quarantined_lines_make_up_the_input(spark, sf_dir, folder):
    usable, quarantined = file_jobs.decode_folder(spark, sf_dir, folder)
    lines = file_jobs.folder_lines(spark, sf_dir, folder)
    if folder in ("words_json", "words_csv", "people_csv"):
        lines = lines.where("line <> ''")  # these formats skip empty lines
    found = usable.select("path", "line_no").union(quarantined.select("path", "line_no"))
    assert found.count() == lines.count()
    assert lines.select("path", "line_no").exceptAll(found).count() == 0
    assert quarantined.where("raw is null or reason is null").count() == 0


def test_file_tables_keep_carriage_returns_and_quarantine_line_breaks(spark, tmp_path):
    lines = [
        (1, '{"c1":{"word":"a\\rb","upper_word":"A"},"word_len":3}'),
        (2, '{"c1":{"word":"a\\nb","upper_word":"A"},"word_len":3}'),
    ]
    table = spark.createDataFrame([("/t/words_json/f", n, x) for n, x in lines], "path string, line_no long, line string")
    table.write.parquet(str(tmp_path / "file_lines.parquet"))
    got = file_jobs.json_to_csv_table(spark, str(tmp_path)).collect()
    assert [(r.line_no, r.word) for r in got] == [(1, "a\rb")]


def socket_table(spark, folder, channel, lines):
    rows = [(i, channel, None, x) for i, x in enumerate(lines)]
    schema = "line_id long, channel string, received_at timestamp, line string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/socket_lines.parquet")


def test_streamed_csv_keeps_a_trailing_carriage_return(spark, tmp_path):
    socket_table(spark, tmp_path, "products", ["7 ab\r", "8 c\rd", "x y", '9 "q",\\'])
    got = {r.line_id: (r.c1, r.c2) for r in line_jobs.product_lines_to_csv_table(spark, str(tmp_path)).collect()}
    assert got == {0: (17, "ab\r"), 1: (19, "c\rd"), 3: (21, '"q",\\')}


def test_token_lengths_keep_carriage_returns(spark, tmp_path):
    socket_table(spark, tmp_path, "prose", ["a\rb c;d e"])
    got = line_jobs.word_len_nested_csv(spark, str(tmp_path), None).collect()
    assert sorted((r.pos, r.word1, r.len) for r in got) == [(0, "a\rb", 3), (2, "e", 1)]


def broker_rows(spark, offsets):
    rows = [("t", 0, o, None, bytearray(b'{"weight":1}'), None, 0) for o in offsets]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, ts timestamp, ts_type int")


def test_ingest_goes_on_after_a_batch_without_bad_records(spark, tmp_path):
    source = str(tmp_path / "source")
    for offsets in ([1, 2], [2, 3]):
        broker_rows(spark, offsets).coalesce(1).write.mode("append").parquet(source)
        merge.run_ingest_merge(spark, source, f"{tmp_path}/checkpoint", f"{tmp_path}/target", f"{tmp_path}/quarantine")
    held = spark.read.schema(broker_jobs.DECODED_SCHEMA).parquet(f"{tmp_path}/target")
    assert sorted(r.offset for r in held.collect()) == [1, 2, 3]


def test_merge_reads_positions_near_the_batch_only(spark, tmp_path):
    columns = "topic string, partition int, offset long"
    target = str(tmp_path / "target")
    held = [("a", 0, 1), ("a", 0, 5), ("a", 1, 6), ("a", 0, 9), ("b", 0, 5), (None, 0, 5)]
    merge.merge_new_positions(spark.createDataFrame(held, columns), target, ["topic", "partition", "offset"])
    batch = spark.createDataFrame([("a", 0, 5), ("a", 0, 7), ("c", 0, 1)], columns)
    near = spark.read.schema(columns).parquet(target).where(merge.near_positions(batch))
    assert sorted((r.topic, r.partition, r.offset) for r in near.collect()) == [("a", 0, 5), ("a", 1, 6)]
    merge.merge_new_positions(batch, target, ["topic", "partition", "offset"])
    merge.merge_new_positions(batch.limit(0), target, ["topic", "partition", "offset"])
    assert spark.read.schema(columns).parquet(target).count() == len(held) + 2


def test_upserts_evaluate_their_changes_once(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            calls.add(batch.num_rows)
            yield batch

    for batch_id in (0, 1):
        changes = spark.range(3).coalesce(1).mapInArrow(count, "id long")
        upsert.upsert_batch(changes, batch_id, str(tmp_path / "table"), ["id"])
    assert calls.value == 6
    assert upsert.read_latest(spark, str(tmp_path / "table")).count() == 3


def test_streamed_csv_copy_accounts_for_every_line(spark, tmp_path):
    # Made-up lines: one that fits, one that is no JSON, and words that nested CSV cannot hold.
    word = lambda w: json.dumps({"c1": {"word": w, "upper_word": "X"}, "word_len": 1})
    made = [word("fits"), "{oops", word("a;b"), word("a\nb")]
    rows = [("/t/words_json/f", i, line) for i, line in enumerate(made)]
    spark.createDataFrame(rows, "path string, line_no bigint, line string").write.parquet(f"{tmp_path}/file_lines.parquet")
    copied = file_jobs.json_to_csv_table(spark, str(tmp_path), f"{tmp_path}/copy", streaming=True)
    assert [(r.line_no, r.word) for r in copied.collect()] == [(0, "fits")]
    aside = spark.read.text(f"{tmp_path}/copy/table").where("status = 'quarantine'").collect()
    found = {r["line_no"]: (r["raw"], r["reason"]) for r in (json.loads(a.value) for a in aside)}
    assert found == {1: (made[1], "not_json_object"), 2: (made[2], "child_holds_separator"), 3: (made[3], "line_break")}


def test_streamed_csv_copy_of_no_lines_is_empty(spark, tmp_path):
    none = spark.createDataFrame([("/t/other/f", 0, "x")], "path string, line_no bigint, line string")
    none.write.parquet(f"{tmp_path}/file_lines.parquet")
    assert file_jobs.json_to_csv_table(spark, str(tmp_path), streaming=True).count() == 0
