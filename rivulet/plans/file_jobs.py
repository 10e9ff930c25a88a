"""Jobs over file-table lines: typed scans of JSON-lines and CSV folders,
nested CSV and JSON encoding, registration of file tables by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.formats import word_rows
from rivulet.formats.json_rows import to_json_keep_nulls
from rivulet.operators.projection import flatten_struct as flatten
from rivulet.plans.stream_support import CSV_WRITE
from rivulet.session import scratch_path
from rivulet.sources.schemas import ACCOUNT_ROW, WORD_ROW
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.runner import run_stream

PEOPLE_COLUMNS = ["firstName", "lastName", "age"]


def folder_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return word_rows.in_folder(read_table(spark, data_dir, "file_lines"), folder)


def set_aside(decoded: DataFrame, purpose: str) -> tuple[DataFrame, DataFrame]:
    """Write decoded rows once and return (usable rows, quarantined rows).

    ``decoded`` carries ``reason``, null for usable rows, and ``raw``, the input
    as it came. One table holds both kinds, partitioned by ``status``, so that
    every row is found in exactly one of them. Quarantined rows keep ``path``,
    ``line_no``, ``raw`` and ``reason``."""
    spark, folder = decoded.sparkSession, scratch_path(decoded.sparkSession, purpose)
    bad = F.col("reason").isNotNull()
    table = decoded.withColumn("raw", F.when(bad, F.col("raw"))).withColumn("status", F.when(bad, F.lit("quarantine")).otherwise(F.lit("ok")))
    table.write.partitionBy("status").parquet(folder)
    table = spark.read.schema(table.schema).parquet(folder)
    usable = table.filter(F.col("status") == "ok").drop("status", "reason", "raw")
    return usable, table.filter(F.col("status") == "quarantine").select("path", "line_no", "raw", "reason")


DECODERS = {
    "words_json": word_rows.decode_word_json,
    "words_csv": word_rows.decode_word_csv,
    "accounts_csv": word_rows.decode_accounts,
    "flat_pipe": word_rows.decode_flat_pipe,
    "tags_csv": word_rows.decode_tags,
    "people_csv": lambda lines: word_rows.decode_to_map(lines, PEOPLE_COLUMNS),
}


def decode_folder(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Usable and quarantined lines of a landing folder under its table's schema."""
    lines = folder_lines(spark, data_dir, folder).withColumn("raw", F.col("line"))
    return set_aside(DECODERS[folder](lines), folder)


def json_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the ``words_json`` JSON-lines table under its declared schema."""
    return decode_folder(spark, data_dir, "words_json")[0]


def quarantined_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Lines of a landing folder that do not fit its table's schema: path,
    line_no, line, reason."""
    return decode_folder(spark, data_dir, folder)[1].withColumnRenamed("raw", "line")


def csv_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (id INT, name STRING) rows of the headerless ``accounts_csv`` table."""
    return decode_folder(spark, data_dir, "accounts_csv")[0]


def flat_csv_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipe-delimited ``flat_pipe`` lines decoded to typed flat rows."""
    return decode_folder(spark, data_dir, "flat_pipe")[0]


def flat_csv_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded flat rows encoded back to pipe-delimited lines."""
    return word_rows.encode_flat_pipe(flat_csv_decode(spark, data_dir)).select("path", "line_no", "line")


def nested_csv_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """``words_csv`` lines whose first cell holds struct children joined by ';'."""
    return decode_folder(spark, data_dir, "words_csv")[0]


def nested_csv_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded JSON word rows encoded as nested CSV lines; rows whose children
    hold ';' are quarantined."""
    encoded = word_rows.encode_word_csv(json_table_scan(spark, data_dir))
    return set_aside(_as_encoded(encoded), "nested_csv")[0].select("path", "line_no", "line")


def _as_encoded(encoded: DataFrame) -> DataFrame:
    """Encoded lines with the row they stand for as ``raw``."""
    return encoded.withColumn("raw", to_json_keep_nulls(F.struct("c1", "word_len"))).drop("c1", "word_len")


def csv_array_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tags_csv`` lines: a ';'-joined list cell and a number cell."""
    return decode_folder(spark, data_dir, "tags_csv")[0]


def csv_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """``people_csv`` records as column-name-to-text maps."""
    return decode_folder(spark, data_dir, "people_csv")[0]


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded JSON word rows with ``c1`` replaced by its leaf fields."""
    return flatten(json_table_scan(spark, data_dir), "c1")


def json_row_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded JSON word rows encoded back to JSON with explicit nulls."""
    rows = json_table_scan(spark, data_dir)
    return rows.select("path", "line_no", to_json_keep_nulls(F.struct("c1", "word_len")).alias("json"))


def exam_name_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with a positive id joined to the exam dimension on id.

    The dimension side is planned by Spark from its measured size: broadcast
    while it is small, a shuffle join otherwise."""
    accounts = csv_table_scan(spark, data_dir).filter(F.col("id") > 0)
    exams = read_table(spark, data_dir, "exams")
    return accounts.join(exams, accounts["id"] == exams["exam_id"], "inner").select(
        "path", "line_no", "id", "name", "exam_name"
    )


WRAP_FUNCTION_SQL = "CREATE OR REPLACE TEMPORARY FUNCTION wrap(x STRING) RETURNS STRING RETURN concat('|', x, '|')"


def register_wrap(spark: SparkSession) -> None:
    """Register ``wrap(x)``: the value's text between pipes, null for null.

    It is a SQL function, so Spark inlines it into generated code; no Python
    runs per row."""
    spark.sql(WRAP_FUNCTION_SQL)


def header_body_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account field wrapped by the registered ``wrap`` function, gathered
    into identical ``header`` and ``body`` structs."""
    register_wrap(spark)
    accounts = csv_table_scan(spark, data_dir)
    return spark.sql(
        """
        SELECT path, line_no,
               named_struct('id', wrap(CAST(id AS STRING)), 'name', wrap(name)) AS header,
               named_struct('id', wrap(CAST(id AS STRING)), 'name', wrap(name)) AS body
        FROM {accounts}
        """,
        accounts=accounts,
    )


def json_to_csv_table(
    spark: SparkSession, data_dir: str, target: str | None = None, streaming: bool = False
) -> DataFrame:
    """Copy the nested JSON word table into a nested CSV file table, then read
    the CSV table back and flatten it. With ``streaming`` the copy is a
    checkpointed stream over the landing lines (a file sink, exactly once).

    The CSV lines carry the source ``path`` and ``line_no`` as two leading
    cells, so every copied row can be traced to its source line. The streamed
    table is partitioned by ``status``: ``ok`` holds the CSV lines, ``quarantine``
    every other input line as JSON with its ``path``, ``line_no`` and ``reason``."""
    target = target or scratch_path(spark, "json_to_csv")
    if streaming:
        source = word_rows.in_folder(stream_table(spark, data_dir, "file_lines"), "words_json")
        rows = word_rows.decode_word_json(source.withColumn("raw", F.col("line"))).withColumnRenamed("reason", "unread")
    else:
        rows = json_table_scan(spark, data_dir)
    encoded = word_rows.encode_word_csv(rows, lead=["path", "line_no"])
    # A line feed would end the line early; the format cannot hold it.
    broken = F.when(F.instr("line", "\n") > 0, F.lit("line_break"))
    encoded = encoded.withColumn("reason", F.coalesce("reason", broken))
    if streaming:
        reason = F.coalesce("unread", "reason")
        aside = F.to_json(F.struct("path", "line_no", "raw", reason.alias("reason")))
        sorted_out = encoded.select(
            F.when(reason.isNull(), F.col("line")).otherwise(aside).alias("value"),
            F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("quarantine")).alias("status"),
        )
        run_stream(
            sorted_out, f"{target}/checkpoint", f"{target}/table", fmt="text", options={"lineSep": "\n"}, partition_by=["status"]
        )
        lines = spark.read.text(f"{target}/table", lineSep="\n")
        # A table without rows has no partitions.
        if "status" in lines.columns:
            lines = lines.filter(F.col("status") == "ok")
        lines = lines.select(F.col("value").alias("line"))
    else:
        fitting = set_aside(_as_encoded(encoded), "json_to_csv")[0].select(F.col("line").alias("value"))
        fitting.write.mode("overwrite").text(f"{target}/table", lineSep="\n")
        lines = spark.read.text(f"{target}/table", lineSep="\n").withColumnRenamed("value", "line")
    decoded = word_rows.decode_word_csv(lines, lead=2).filter(F.col("reason").isNull())
    return decoded.select(
        F.col("lead0").alias("path"),
        F.col("lead1").cast("bigint").alias("line_no"),
        F.col("c1.word").alias("word"),
        F.col("c1.upper_word").alias("upper_word"),
        "word_len",
    )


def register_file_table(
    spark: SparkSession,
    name: str,
    schema,
    fmt: str,
    location: str,
    options: dict[str, str] | None = None,
) -> None:
    """Register (or replace) an external file table in the catalog, so queries
    address it by name."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source=fmt, schema=schema, **(options or {}))


FILE_TABLES = {
    "accounts": (ACCOUNT_ROW, "csv", "accounts_csv"),
    "words": (WORD_ROW, "json", "words_json"),
}
FILE_OPTIONS = {"csv": CSV_WRITE, "json": {"ignoreNullFields": "false"}}


def file_table_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landing folders as file tables and count what queries by name return.

    Spark's own readers are laxer than the declared rules (they take a line with
    too many cells, say). So a table's folder holds the lines that its decoder lets
    through, written in the declared format; the others are quarantined."""
    counts = []
    for name, (schema, fmt, folder) in FILE_TABLES.items():
        location = scratch_path(spark, folder)
        usable = decode_folder(spark, data_dir, folder)[0]
        usable.select(*schema.fieldNames()).write.format(fmt).options(**FILE_OPTIONS[fmt]).save(location)
        register_file_table(spark, name, schema, fmt, location, FILE_OPTIONS[fmt])
        counts.append(spark.table(name).select(F.lit(name).alias("table_name")).groupBy("table_name").agg(F.count("*").alias("n_rows")))
    return reduce(DataFrame.union, counts)


def nested_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word rows that one of the JSON and the nested CSV table holds more often.

    Both are declared by name with their struct column and compared on its
    fields. Empty text counts as null, which is all that CSV can tell."""
    for name, folder in (("json_table", "words_json"), ("csv_table", "words_csv")):
        decode_folder(spark, data_dir, folder)[0].select("c1", "word_len").createOrReplaceTempView(name)
    return spark.sql(
        """
        SELECT word, upper_word, word_len, sum(in_json) AS json_rows, sum(1 - in_json) AS csv_rows
        FROM (
            SELECT nullif(c1.word, '') AS word, nullif(c1.upper_word, '') AS upper_word, word_len, 1L AS in_json FROM json_table
            UNION ALL
            SELECT nullif(c1.word, ''), nullif(c1.upper_word, ''), word_len, 0L FROM csv_table
        )
        GROUP BY ALL
        HAVING json_rows <> csv_rows
        """
    )
