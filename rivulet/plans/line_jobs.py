"""Jobs over streamed text lines: replayable delivery, parsing into file
tables, word counts, user functions and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.formats.csv_cells import quote_if_needed, split_cells, unquote
from rivulet.functions.text import space_fields, strict_int, word_tokens
from rivulet.functions.time import epoch_seconds_now, stamp_epoch_seconds, with_processing_time
from rivulet.functions.udfs import TimesTen, batched_lookup, column_counter, four_names
from rivulet.functions.json_values import fits_int32
from rivulet.operators import parsing
from rivulet.operators.as_of import join_as_of
from rivulet.operators.schema_check import check_insert, converted
from rivulet.plans.stream_support import CSV_READ, CSV_WRITE, insert_into_table, run_to_table, run_with_quarantine, socket_stream
from rivulet.session import scratch_path
from rivulet.sources.schemas import SOCKET_LINES
from rivulet.sources.schemas import ITEM_VERSIONS
from rivulet.sources.tables import read_table, stream_parquet, stream_table, table_path
from rivulet.streaming.logged_sink import read_log, run_logged
from rivulet.streaming.runner import run_stream, ship_package
from rivulet.streaming.upsert import read_latest, upsert_batch

# ------------------------------------------------------------ delivery


def text_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line delivered once to a Parquet sink by a checkpointed stream."""
    return run_to_table(socket_stream(spark, data_dir), "text_lines", schema=SOCKET_LINES)


def deliver_lines(spark: SparkSession, source: str, checkpoint: str, sink: str, max_files_per_trigger=None) -> None:
    """Entry point: stream line files under ``source`` into ``sink``; calling
    it again with the same checkpoint resumes without loss or repeats."""
    stream = stream_parquet(spark, source, SOCKET_LINES, max_files_per_trigger)
    run_stream(stream, checkpoint, sink)


def sink_commit_log(spark: SparkSession, data_dir: str, failing: tuple[tuple[int, int], ...] = ((0, 1),)) -> DataFrame:
    """Deliver every line through a sink that logs how each attempt at a batch
    ended. ``failing`` names attempts (batch, attempt) that break off half-way."""
    root = scratch_path(spark, "logged_lines")
    run_logged(socket_stream(spark, data_dir), f"{root}/checkpoint", f"{root}/sink", failing)
    return read_log(spark, f"{root}/sink").drop("files")


# ------------------------------------------------------------ words


# Lines per block when numbering tokens: a block bounds the rows of one word
# that a single task numbers.
LINE_BLOCK = 4096


def tokens(lines: DataFrame) -> DataFrame:
    """One row per word token: line_id, pos (0-based), word."""
    return lines.select("line_id", F.posexplode(word_tokens(F.col("line"))).alias("pos", "word"))


def prose_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens(parsing.lines_of(read_table(spark, data_dir, "socket_lines"), "prose"))


def word_totals_stream(lines: DataFrame) -> DataFrame:
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def run_word_totals(spark: SparkSession, lines: DataFrame, checkpoint: str, table: str) -> None:
    """Totals per word from a streaming aggregation; each micro-batch upserts
    its changed words into ``table`` (see ``rivulet.streaming.upsert``)."""

    def upsert(changes: DataFrame, batch_id: int) -> None:
        upsert_batch(changes, batch_id, table, ["word"])

    run_stream(word_totals_stream(lines), checkpoint, output_mode="update", foreach_batch=upsert)


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over the streamed prose lines."""
    root = scratch_path(spark, "word_totals")
    run_word_totals(spark, socket_stream(spark, data_dir, "prose"), f"{root}/checkpoint", f"{root}/table")
    return read_latest(spark, f"{root}/table")


def socket_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-token running count of its word over the streamed prose lines.

    Each micro-batch is numbered in the JVM with line blocks (so hot words
    spread over many tasks) and offset by the word totals kept from earlier
    batches; the totals table is upserted after every batch and survives
    restarts (see ``rivulet.streaming.keyed_counts``)."""
    from rivulet.streaming.keyed_counts import run_keyed_running_count

    root = scratch_path(spark, "word_count")
    run_keyed_running_count(
        tokens(socket_stream(spark, data_dir, "prose")),
        ["word"],
        ["line_id", "pos"],
        [F.floor(F.col("line_id") / F.lit(LINE_BLOCK)).cast("bigint")],
        f"{root}/checkpoint",
        f"{root}/rows",
        f"{root}/totals",
    )
    schema = "line_id bigint, pos int, word string, running_count bigint"
    return spark.read.schema(schema).parquet(f"{root}/rows/batch_id=*")


def socket_word_count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same running counts with a ``count`` value state per word in the state
    store. Tokens are numbered in line blocks; only the blocks' sizes go to the
    state (one Python call per word and batch, so suited to modest vocabularies)."""
    from rivulet.streaming.keyed_counts import run_running_count_by_state

    return run_running_count_by_state(
        tokens(socket_stream(spark, data_dir, "prose")),
        "word",
        ["line_id", "pos"],
        F.floor(F.col("line_id") / F.lit(LINE_BLOCK)).cast("bigint"),
        scratch_path(spark, "word_count_state"),
    )


def socket_word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same running counts computed over the whole table at once, with the
    block-split running count that keeps hot words balanced."""
    from rivulet.operators.running import running_count

    toks = prose_tokens(spark, data_dir)
    return running_count(
        toks, ["word"], ["line_id", "pos"], [F.floor(F.col("line_id") / F.lit(LINE_BLOCK)).cast("bigint")]
    ).select("line_id", "pos", "word", "running_count")


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of distinct words
    (relative standard deviation ``rsd``; 5% is five deviations at 0.01)."""
    toks = prose_tokens(spark, data_dir)
    return toks.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).alias("distinct_words"),
    )


def heavy_hitter_words(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Counts are exact (a partial-then-final aggregation, so hot words are
    combined map-side); the token total is a scalar subquery."""
    toks = prose_tokens(spark, data_dir)
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    total = toks.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("est_count") >= F.lit(share) * total)


# ------------------------------------------------------------ compression


def lz4_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write every line as LZ4-compressed JSON lines, read them back, and write
    the size report (raw and compressed byte totals) to ``<folder>/report``.
    The rows returned are the ones read back."""
    folder = folder or scratch_path(spark, "lz4")
    lines = read_table(spark, data_dir, "socket_lines").select("line_id", "line")
    lines.write.mode("overwrite").option("compression", "lz4").json(f"{folder}/data")
    lz4_sizes(spark, data_dir, f"{folder}/data").write.mode("overwrite").json(f"{folder}/report")
    return spark.read.schema("line_id bigint, line string").json(f"{folder}/data")


def lz4_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the LZ4 round trip and return its size report (one row)."""
    folder = scratch_path(spark, "lz4")
    lz4_round_trip(spark, data_dir, folder)
    return spark.read.schema("raw_bytes bigint, compressed_bytes bigint").json(f"{folder}/report")


def lz4_sizes(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """One row: raw_bytes = UTF-8 bytes of all line text; compressed_bytes =
    bytes of the compressed files (sizes come from file metadata)."""
    raw = read_table(spark, data_dir, "socket_lines").agg(F.sum(F.octet_length("line")).alias("raw_bytes"))
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.lz4")
        .load(folder)
        .agg(F.sum("length").alias("compressed_bytes"))
    )
    return raw.select("raw_bytes", files.select("compressed_bytes").scalar().alias("compressed_bytes"))


# ------------------------------------------------------------ parsing into tables


def ops_lines_to_json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ops lines parsed and appended to a JSON file table by a stream; bad lines
    go to the table's quarantine partition with their reason."""
    parsed = parsing.parse_ops(socket_stream(spark, data_dir, "ops"))
    schema = "line_id bigint, id int, op_type string, tid string"
    return run_with_quarantine(parsed, "ops_json", fmt="json", schema=schema)


def product_lines_to_csv_table(
    spark: SparkSession, data_dir: str, table: str = "product_values", root: str | None = None
) -> DataFrame:
    """Product lines through two named view stages (``id * 2``, then ``+ 3``),
    inserted by position into the CSV table ``table`` of the catalog, which a query
    reads by name. Short lines, bad ids and results outside 32 bits are quarantined.

    With the ``root`` of an earlier call the insert resumes; without it the table
    is declared anew."""
    parsed = parsing.parse_id_text(socket_stream(spark, data_dir, "products"), "product_id", "product_name")
    parsed.createOrReplaceTempView("product_lines")
    spark.sql(
        "SELECT line_id, CAST(product_id AS BIGINT) * 2 AS doubled, product_name, line, reason FROM product_lines"
    ).createOrReplaceTempView("product_stage_doubled")
    staged = spark.sql(
        "SELECT line_id, doubled + 3 AS result, product_name, line, reason FROM product_stage_doubled"
    )
    checked = staged.withColumn(
        "reason",
        F.coalesce(F.col("reason"), F.when(~fits_int32(F.col("result")), F.lit("result_out_of_range"))),
    )
    by_position = checked.select("line_id", F.col("result").try_cast("int").alias("result"), "product_name", "line", "reason")
    if root is None:
        root = scratch_path(spark, "products_csv")
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    insert_into_table(by_position, table, "line_id bigint, c1 int, c2 string", "csv", root, CSV_WRITE)
    return spark.table(table)


def stamp_lines_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp lines with the current epoch seconds (one value per micro-batch)
    and the stamp ``yyyyMMddHHmmss`` read in UTC (null unless a real instant)."""
    parsed = parsing.parse_id_text(socket_stream(spark, data_dir, "stamps"), "product_id", "stamp")
    out = parsed.select(
        "line_id",
        "product_id",
        epoch_seconds_now().alias("now_s"),
        stamp_epoch_seconds(F.col("stamp")).alias("stamp_s"),
        "line",
        "reason",
    )
    return run_with_quarantine(out, "stamps", schema="line_id bigint, product_id int, now_s bigint, stamp_s bigint")


# ------------------------------------------------------------ user functions


def coalesce_udf_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed integer lines through the call-counting function, with
    ``COALESCE(f(a), 'default')``."""
    ship_package(spark)
    parsed = parsing.parse_int_line(socket_stream(spark, data_dir, "signed"))
    out = parsed.select(
        "line_id",
        F.when(F.col("reason").isNull(), F.coalesce(column_counter(F.col("a"), F.col("line")), F.lit("default"))).alias("result"),
        "line",
        "reason",
    )
    return run_with_quarantine(out, "coalesce_udf", schema="line_id bigint, result string")


def lateral_times_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer lines paired with the table function's rows, applied twice in
    chained lateral joins; results outside 32 bits are left out."""
    ship_package(spark)
    spark.udtf.register("times_ten", TimesTen)
    parsed = parsing.parse_int_line(socket_stream(spark, data_dir, "ints"))
    joined = spark.sql(
        """
        SELECT s.line_id, s.a, t1.b AS b, t2.b AS c, s.line, s.reason
        FROM {lines} AS s,
             LATERAL times_ten(s.a) AS t1,
             LATERAL times_ten(t1.b) AS t2
        """,
        lines=parsed,
    )
    out_of_range = ~(fits_int32(F.col("b")) & fits_int32(F.col("c")))
    checked = joined.select(
        "line_id",
        "a",
        F.col("b").try_cast("int").alias("b"),
        F.col("c").try_cast("int").alias("c"),
        "line",
        F.coalesce(F.col("reason"), F.when(out_of_range, F.lit("result_out_of_range"))).alias("reason"),
    )
    return run_with_quarantine(checked, "lateral", schema="line_id bigint, a int, b int, c int")


def stream_view_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """A parsed stream registered as a view with fields renamed by position,
    queried with aliases, and written back out as an append stream."""
    parsed = parsing.parse_ops(socket_stream(spark, data_dir, "ops"))
    parsed.toDF("line_id", "c1", "c2", "c3", "line", "reason").createOrReplaceTempView("ops_view")
    result = spark.sql("SELECT line_id, c1 AS id_out, c2 AS op_out, c3 AS tid_out, line, reason FROM ops_view")
    schema = "line_id bigint, id_out int, op_out string, tid_out string"
    return run_with_quarantine(result, "view_rename", schema=schema)


def rolling_csv_sink(spark: SparkSession, data_dir: str, roll_interval: str | None = "30 seconds") -> DataFrame:
    """Parsed ops lines appended to a CSV folder. The query runs on a
    processing-time trigger of ``roll_interval``, and every micro-batch starts
    new part files, so a new file starts at least that often; the file sink's
    log commits whole batches, so readers never see partial files. Here the
    query stops once the available input is processed (``roll_interval=None``
    consumes it as one bounded run instead)."""
    parsed = parsing.parse_ops(socket_stream(spark, data_dir, "ops"))
    kwargs = {"processing_time": roll_interval} if roll_interval else {}
    return run_with_quarantine(parsed, "rolling_csv", fmt="csv",
                               schema="line_id bigint, id int, op_type string, tid string",
                               options=CSV_WRITE, read_options=CSV_READ, **kwargs)


def console_render(spark: SparkSession, data_dir: str, label: str = "$") -> DataFrame:
    """Order events rendered as ``<label>> stream,user,product,amount``."""
    events = stream_table(spark, data_dir, "order_events")
    return run_to_table(render_rows(events, ["stream", "user", "product", "amount"], label),
                        "console", schema="text string")


def render_rows(df: DataFrame, columns: list[str], label: str = "") -> DataFrame:
    """One text line per row: values joined by ',', null written as ``null``,
    prefixed by ``label> `` unless the label is empty."""
    body = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns])
    text = F.concat(F.lit(f"{label}> "), body) if label else body
    return df.select(text.alias("text"))


# ------------------------------------------------------------ lookups


def write_quarantine(bad: DataFrame, folder: str, batch_id: int, reason: str) -> None:
    """Write a micro-batch's unusable lines (line_id, line, reason) to its own
    partition of a quarantine table; a replayed batch overwrites its partition."""
    (
        bad.select("line_id", "line", F.lit(reason).alias("reason"))
        .write.mode("overwrite")
        .parquet(f"{folder}/batch_id={batch_id}")
    )


def item_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_int_line(socket_stream(spark, data_dir, "items"), "item_id")


def lookup_as_of(requests: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join each request to the dimension version in effect at its
    ``proc_time``: the greatest ``valid_from`` at or before it (inner join)."""
    found = join_as_of(requests, dimension, "item_id", "proc_time", "valid_from").where("version is not null")
    return found.select("line_id", "item_id", F.col("version.item_id").alias("dim_item_id"), "version.item_name", "proc_time")


def item_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version of the item dimension with the period in which it is valid and
    the requests that it answered. Lines that are no item id are quarantined."""
    lines = parsing.lines_of(read_table(spark, data_dir, "socket_lines"), "items")
    requests = lines.select("line_id", strict_int(F.col("line")).alias("item_id"), "received_at", "line")
    write_quarantine(requests.where("item_id is null"), scratch_path(spark, "item_usage_quarantine"), 0, "not_int32")
    versions = read_table(spark, data_dir, "item_versions").distinct()
    answered = join_as_of(requests.where("item_id is not null").drop("line"), versions, "item_id", "received_at", "valid_from")
    usage = answered.where("version is not null").groupBy("version.item_id", "version.valid_from").agg(
        F.count("*").alias("requests"), F.min("received_at").alias("first_request"), F.max("received_at").alias("last_request")
    )
    ends = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", ends).join(usage, ["item_id", "valid_from"], "left").select(
        "item_id", "valid_from", "valid_to", "item_name", F.coalesce("requests", F.lit(0)).alias("requests"), "first_request", "last_request"
    )


def item_lookup_join(spark: SparkSession, data_dir: str, dimension_path: str | None = None) -> DataFrame:
    """Requested item ids joined to the item dimension as of each request's
    processing time. The dimension is re-read in every micro-batch, so a new
    version affects later requests only; earlier output is never revised."""
    dim_path = dimension_path or table_path(data_dir, "item_versions")
    lines = with_processing_time(socket_stream(spark, data_dir, "items"), "proc_time", recorded="received_at")
    requests = lines.select("line_id", strict_int(F.col("line")).alias("item_id"), "proc_time", "line")
    root = scratch_path(spark, "item_lookup")

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        dimension = batch.sparkSession.read.schema(ITEM_VERSIONS).parquet(dim_path)
        good = batch.filter(F.col("item_id").isNotNull()).drop("line")
        lookup_as_of(good, dimension).write.mode("overwrite").parquet(f"{root}/table/batch_id={batch_id}")
        write_quarantine(batch.filter(F.col("item_id").isNull()), f"{root}/quarantine", batch_id, "not_int32")
        batch.unpersist()

    run_stream(requests, f"{root}/checkpoint", foreach_batch=join_batch)
    schema = "line_id bigint, item_id int, dim_item_id int, item_name string, proc_time timestamp"
    return spark.read.schema(schema).parquet(f"{root}/table/batch_id=*")


#: Groups of item ids that are looked up side by side.
LOOKUP_GROUPS = 64


def item_lookup_udtf(spark: SparkSession, data_dir: str, find=four_names) -> DataFrame:
    """Requested item ids joined to the rows a user lookup function returns.

    ``find`` gets the distinct ids of a micro-batch, many in one call (see
    ``batched_lookup``), and its rows are joined back to the requests. The ids are
    dealt into ``LOOKUP_GROUPS`` groups, so at most as many calls run at a time."""
    ship_package(spark)
    spark.udtf.register("item_lookup", batched_lookup(find))
    requests = item_requests(spark, data_dir)
    root = scratch_path(spark, "item_udtf")

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_quarantine(batch.filter(F.col("reason").isNotNull()), f"{root}/quarantine", batch_id, "not_int32")
        batch = batch.filter(F.col("reason").isNull())
        ids = batch.select("item_id", F.expr(f"pmod(hash(item_id), {LOOKUP_GROUPS})").alias("part")).distinct()
        found = batch.sparkSession.sql(
            "SELECT item_id AS key, item_name FROM item_lookup(TABLE(SELECT * FROM {ids}) PARTITION BY part)", ids=ids
        )
        (
            batch.join(found, batch["item_id"] == found["key"], "inner")
            .select("line_id", "item_id", "item_name")
            .write.mode("overwrite")
            .parquet(f"{root}/table/batch_id={batch_id}")
        )
        batch.unpersist()

    run_stream(requests, f"{root}/checkpoint", foreach_batch=join_batch)
    return spark.read.schema("line_id bigint, item_id int, item_name string").parquet(f"{root}/table/batch_id=*")


# ------------------------------------------------------------ typed inserts

INSERT_TARGET = T.StructType(
    [
        T.StructField("c1", T.StructType([T.StructField("word1", T.StringType()), T.StructField("word2", T.StringType())])),
        T.StructField("c2", T.StructType([T.StructField("len", T.IntegerType())])),
    ]
)


def insert_type_check(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build ``c1 = ROW(name, id), c2 = ROW(id)`` from product lines and insert
    it into a table declared ``c1 ROW<word1 STRING, word2 STRING>, c2 ROW<len INT>``
    only if the types agree by position. Returns the one-row check report."""
    parsed = parsing.good(
        parsing.parse_id_text(read_table(spark, data_dir, "socket_lines").filter(F.col("channel") == "products"),
                              "id", "name")
    )
    result = parsed.select(
        F.struct(F.col("name").alias("word1"), F.col("id").alias("word2")).alias("c1"),
        F.struct(F.col("id").alias("len")).alias("c2"),
    )
    target = target or scratch_path(spark, "insert_target")
    return check_insert(result, INSERT_TARGET, target)


def insert_with_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert ``c1 = ROW(name, id), c2 = ROW(id)`` from product lines into a JSON
    table of other types, converting each field by position. Lines that can't be
    parsed and rows that the table can't hold are quarantined."""
    parsed = parsing.parse_id_text(socket_stream(spark, data_dir, "products"), "id", "name")
    rows = parsed.select("line_id", F.struct("name", "id").alias("a"), F.struct("id").alias("b"), "line", "reason")
    (c1, c1_fits), (c2, c2_fits) = (
        converted(F.col(c), rows.schema[c].dataType, INSERT_TARGET[i].dataType) for i, c in enumerate("ab")
    )
    reason = F.coalesce("reason", F.when(~(c1_fits & c2_fits), F.lit("does_not_fit_target")))
    inserted = rows.select("line_id", c1.alias("c1"), c2.alias("c2"), "line", reason.alias("reason"))
    schema = T.StructType([T.StructField("line_id", T.LongType()), *INSERT_TARGET.fields]).toDDL()
    return run_with_quarantine(inserted, "insert_with_cast", fmt="json", schema=schema)


# ------------------------------------------------------------ nested CSV sink


def word_len_rows(lines: DataFrame) -> DataFrame:
    """One row per single-space token: line_id, pos, word1 = word2 = token,
    len = its length in code points."""
    return lines.select("line_id", F.posexplode(space_fields(F.col("line"))).alias("pos", "word1")).select(
        "line_id", "pos", "word1", F.col("word1").alias("word2"), F.length("word1").alias("len")
    )


def word_len_nested_csv(spark: SparkSession, data_dir: str, roll_interval: str | None = "30 seconds") -> DataFrame:
    """Tokens with their lengths appended to a CSV table declared
    ``c1 ROW<word1, word2>, c2 ROW<len>``, each struct in one cell with children
    joined by ';' (line_id and pos lead as two plain cells), then read back.
    Tokens holding ';' cannot be held by a struct cell; they go to a quarantine table."""
    rows = word_len_rows(socket_stream(spark, data_dir, "prose"))
    fits = ~F.coalesce(F.instr("word1", ";") > 0, F.lit(False))
    cell1 = quote_if_needed(F.concat(F.col("word1"), F.lit(";"), F.col("word2")))
    line = F.concat_ws(",", F.col("line_id").cast("string"), F.col("pos").cast("string"), cell1,
                       F.col("len").cast("string"))
    kwargs = {"processing_time": roll_interval} if roll_interval else {}
    run_to_table(rows.filter(~fits).withColumn("reason", F.lit("token_holds_separator")), "word_len_quarantine")
    # Only a line feed ends a line: tokens may hold a carriage return.
    line_end = {"lineSep": "\n"}
    written = run_to_table(rows.filter(fits).select(line.alias("value")), "word_len_csv", fmt="text",
                           schema="value string", options=line_end, read_options=line_end, **kwargs)
    cells = split_cells(F.col("value"))
    parsed = written.select(cells.alias("_c"))
    children = F.split(unquote(F.get("_c", 2)), ";", -1)
    return parsed.select(
        F.get("_c", 0).cast("bigint").alias("line_id"),
        F.get("_c", 1).cast("int").alias("pos"),
        F.nullif(F.get(children, 0), F.lit("")).alias("word1"),
        F.nullif(F.get(children, 1), F.lit("")).alias("word2"),
        F.get("_c", 3).cast("int").alias("len"),
    )
