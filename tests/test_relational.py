import pytest
from pyspark.sql import functions as F

from rivulet.operators.projection import flatten_struct, project_by_pattern, project_by_position
from rivulet.operators.running import running_count
from rivulet.operators.schema_check import check_insert, first_mismatch
from rivulet.plans.line_jobs import INSERT_TARGET
from rivulet.plans import relational_jobs
from rivulet.plans.relational_jobs import orders_union
from rivulet.session import session_conf


def test_orders_union_example(spark):
    rows = [("A", 1, "beer", 3), ("A", 1, "diaper", 4), ("A", 3, "rubber", 2),
            ("B", 2, "pen", 3), ("B", 2, "rubber", 3), ("B", 4, "beer", 1), ("A", 5, None, None)]
    df = spark.createDataFrame(rows, "stream string, user bigint, product string, amount int")
    got = sorted(tuple(r) for r in orders_union(spark, "", df).collect())
    assert got == [(1, "beer", 3), (1, "diaper", 4), (4, "beer", 1)]


def test_patterns_and_positions(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "topic int, offset int, Ts int, ts_type int")
    assert project_by_pattern(df, ["t.*", "offset", "t.*"]).columns == ["topic", "offset", "ts_type"]
    assert project_by_pattern(df, "*").columns == df.columns
    assert project_by_pattern(df, ["T.*"]).columns == ["Ts"]
    assert project_by_pattern(df, ["off"]).columns == []
    assert project_by_position(df, [2, 0]).columns == ["Ts", "topic"]
    with pytest.raises(IndexError):
        project_by_position(df, [4])


def test_flatten(spark):
    df = spark.createDataFrame([(1, {"a": "x", "b": None}, 2), (3, None, 4)], "k int, s struct<a:string,b:string>, z int")
    out = flatten_struct(df, "s")
    assert out.columns == ["k", "a", "b", "z"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", None, 2), (3, None, None, 4)]


def test_insert_check_refuses_and_writes_nothing(spark, workdir):
    result = spark.createDataFrame([(("n", 1), (1,))], "c1 struct<a:string,b:int>, c2 struct<x:int>")
    assert first_mismatch(result.schema, INSERT_TARGET) == "c1.word2"
    report = check_insert(result, INSERT_TARGET, workdir + "/t").collect()
    assert [tuple(r) for r in report] == [(False, "c1.word2")]
    import os

    assert not os.path.exists(workdir + "/t")
    ok = spark.createDataFrame([(("n", "1"), (1,))], "c1 struct<a:string,b:string>, c2 struct<x:int>")
    assert [tuple(r) for r in check_insert(ok, INSERT_TARGET, workdir + "/t").collect()] == [(True, None)]
    assert spark.read.parquet(workdir + "/t").columns == ["c1", "c2"]


def test_running_count_matches_row_number_with_hot_key(spark):
    base = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise((F.col("id") * 7919 % 97).cast("int")).alias("k"),
        (F.col("id") % 4).cast("int").alias("p"),
        (F.col("id") * 13 % 100003).alias("o"),
    )
    from pyspark.sql import Window

    want = base.withColumn("rc", F.row_number().over(Window.partitionBy("k").orderBy("p", "o")).cast("bigint"))
    got = running_count(base, ["k"], ["p", "o"], [F.col("p"), F.floor(F.col("o") / 1000)], "rc")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_running_count_sorts_its_rows_once(spark):
    rows = spark.createDataFrame([(5, 0, 1)], "k int, p int, o long")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        plan = running_count(rows, ["k"], ["p", "o"], [F.col("p")])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 3  # the rows, and the blocks twice


def test_large_joins_are_sorted_in_many_ranges(spark, workdir, monkeypatch):
    monkeypatch.setattr(relational_jobs, "SORTED_ROWS", 100)
    # Made-up people, half of them of one name.
    users = spark.range(40).selectExpr("id", "if(id % 2 = 0, 'guest', null) AS name", "40 AS age")
    users.write.parquet(f"{workdir}/app_users.parquet")
    spark.range(11, 61).selectExpr("id", "'guest' AS name", "'c' || id AS company").write.parquet(f"{workdir}/job_posts.parquet")
    joined = relational_jobs.users_jobs_join(spark, workdir)
    sizes = [r[0] for r in joined.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 20 * 50 and max(sizes) < 500
    ids = [r.user_id for r in joined.collect()]
    assert ids == sorted(ids)
