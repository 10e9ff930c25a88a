import re

from pyspark.sql import functions as F

from rivulet.functions.udfs import TimesTen, batched_lookup, column_counter
from rivulet.operators.parsing import parse_int_line
from rivulet.plans.line_jobs import item_lookup_udtf
from rivulet.streaming.runner import ship_package


def test_counter_under_coalesce(spark):
    ship_package(spark)
    # Made-up signed lines, including ones that are not integers.
    lines = spark.createDataFrame(
        [(i, t) for i, t in enumerate(["5", "-3", "007", "-0", "x", "", " 4", "2147483648"])], "line_id bigint, line string"
    )
    parsed = parse_int_line(lines).filter("reason IS NULL")
    out = dict(
        parsed.select("line_id", F.coalesce(column_counter("a", "line"), F.lit("default"))).collect()
    )
    assert set(out) == {0, 1, 2, 3}
    assert out[1] == "default"
    for line_id, text in [(0, "5"), (2, "007"), (3, "-0")]:
        assert re.fullmatch(rf"column:{re.escape(text)} count:[1-9][0-9]*", out[line_id])


def test_table_functions(spark):
    ship_package(spark)
    spark.udtf.register("times_ten", TimesTen)
    rows = spark.sql(
        "SELECT a, t1.b, t2.b AS c FROM VALUES (2), (-7) AS v(a), LATERAL times_ten(a) t1, LATERAL times_ten(t1.b) t2"
    ).collect()
    assert sorted(tuple(r) for r in rows) == [(-7, -70, -700), (2, 20, 200)]


def test_lookup_takes_many_ids_in_one_call(spark):
    ship_package(spark)
    calls, asked = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)

    def find(ids):
        calls.add(1)
        asked.add(len(ids))
        return [(i, name) for i in ids if i % 2 for name in "abcd"]  # even ids are unknown

    spark.udtf.register("some_names", batched_lookup(find, 100))
    ids = spark.range(500).selectExpr("cast(nullif(id, 7) as int) AS item_id", "id % 2 AS part")
    found = spark.sql("SELECT * FROM some_names(TABLE(SELECT * FROM {ids}) PARTITION BY part)", ids=ids).collect()
    assert sorted(map(tuple, found)) == [(i, name) for i in range(1, 500, 2) if i != 7 for name in "abcd"]
    assert (calls.value, asked.value) == (6, 499)  # 250 and 249 ids, at most 100 a call


def test_requests_without_found_rows_are_left_out(spark, tmp_path):
    schema = "line_id bigint, channel string, line string, received_at timestamp"
    lines = spark.createDataFrame([(0, "items", "3", None), (1, "items", "4", None), (2, "items", "x", None), (3, "items", "3", None)], schema)
    lines.write.parquet(f"{tmp_path}/socket_lines.parquet")
    found = item_lookup_udtf(spark, str(tmp_path), lambda ids: [(i, n) for i in ids if i == 3 for n in ("p", "q")])
    assert sorted(map(tuple, found.collect())) == [(0, 3, "p"), (0, 3, "q"), (3, 3, "p"), (3, 3, "q")]
