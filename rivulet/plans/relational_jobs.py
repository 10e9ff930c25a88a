"""Small relational jobs: joins with filters, grouped counts, filtered unions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

USERS_JOBS_SQL = """
SELECT u.id AS user_id, u.name AS user_name, j.company AS user_company, u.age AS user_age
FROM {users} AS u JOIN {jobs} AS j ON u.name = j.name
WHERE u.age > 30 AND j.id > 10
"""
MATCHES_SQL = """
SELECT sum(u.n * j.n)
FROM (SELECT name, count(*) AS n FROM {users} WHERE age > 30 GROUP BY name) AS u
JOIN (SELECT name, count(*) AS n FROM {jobs} WHERE id > 10 GROUP BY name) AS j ON u.name = j.name
"""
# Rows that one task sorts.
SORTED_ROWS = 1_000_000


def users_jobs_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users older than 30 joined on name to jobs with id above 10, by user id.

    Both filters are pushed below the join (and into the Parquet scans); the
    join on a skewed name (``guest``) is a shuffle join that AQE can split. A name
    gives a row for each pair of its users and jobs, so the result can outgrow both
    tables. It is sorted in as many ranges of user ids as its size asks for."""
    tables = {"users": read_table(spark, data_dir, "app_users"), "jobs": read_table(spark, data_dir, "job_posts")}
    matches = spark.sql(MATCHES_SQL, **tables).first()[0] or 0
    ranges = matches // SORTED_ROWS + 1
    return spark.sql(USERS_JOBS_SQL, **tables).repartitionByRange(ranges, "user_id").sortWithinPartitions("user_id")


def triple_subject_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples per subject; the null subject's group counts 0 (COUNT(s))."""
    triples = read_table(spark, data_dir, "triples")
    return triples.groupBy("s").agg(F.count("s").alias("n"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that the same users order, over both order streams, with
    ``lift``: how much more often than if products were chosen independently.

    Orders are reduced to one row for each user and product first, so repeated
    orders cost nothing in the join."""
    orders = read_table(spark, data_dir, "order_events").where("product is not null")
    has = orders.select("user", "product").distinct()
    users = has.groupBy("product").agg(F.count("*").alias("users"))
    all_users = has.select(F.count_distinct("user")).scalar()
    pairs = has.withColumnRenamed("product", "product_a").join(has.withColumnRenamed("product", "product_b"), "user").where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("users_both"))
    for side in "ab":
        pairs = pairs.join(users.toDF(f"product_{side}", f"users_{side}"), f"product_{side}")
    lift = F.col("users_both") * all_users / (F.col("users_a") * F.col("users_b"))
    return pairs.select("product_a", "product_b", "users_a", "users_b", "users_both", lift.alias("lift"))


def orders_union(spark: SparkSession, data_dir: str, orders: DataFrame | None = None) -> DataFrame:
    """Stream A orders with amount > 2 and stream B orders with amount < 2,
    combined by position, duplicates kept. Works on a table or a stream."""
    orders = orders if orders is not None else read_table(spark, data_dir, "order_events")
    a = orders.filter((F.col("stream") == "A") & (F.col("amount") > 2)).select("user", "product", "amount")
    b = orders.filter((F.col("stream") == "B") & (F.col("amount") < 2)).select("user", "product", "amount")
    return a.union(b)
