"""A content-addressed archive of web pages as WARC records.

An archive is a folder with two tables. ``heads`` holds the exact header bytes of
every record (those of WARC and of HTTP); ``payloads`` holds each distinct payload
once, under its SHA-256 digest. A join gives the records back, byte for byte, and
every payload is held against its digest on the way.

Of records with equal payloads the one with the smallest ``page_id`` is a
``response``; the others are ``revisit`` records, which name it and have no
payload of their own. Payloads below ``LEAST_SHARED`` bytes aren't worth a
reference, so all their records are responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.support import saved
from rivulet.session import scratch_path
from rivulet.sources.tables import read_table

LEAST_SHARED = 100
#: Digests that more than one in ``HOT`` rows have are joined by broadcast; there
#: are fewer than ``HOT`` of them.
HOT = 1000
END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def join_by_digest(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Left-join ``rows`` to ``table``, which has one row for a digest and the
    number ``n`` of ``rows`` that have it. A digest of very many rows doesn't
    bring them together in one task."""
    columns = [c for c in table.columns if c not in ("digest", "n")]
    limit = (table.agg(F.sum("n")).first()[0] or 0) / HOT
    hot = table.where(F.col("n") > limit).select("digest", F.struct(*columns).alias("hot"))
    rest = table.where(F.col("n") <= limit).select(F.col("digest").alias("met"), F.struct(*columns).alias("rest"))
    rows_met = rows.join(F.broadcast(hot), "digest", "left")
    # Rows that are settled go anywhere: no digest looks like their key.
    key = F.when(F.col("hot").isNull(), F.col("digest")).otherwise(F.xxhash64(*rows.columns).cast("string"))
    joined = rows_met.withColumn("met", key).join(rest, "met", "left")
    return joined.select(*rows.columns, *(F.coalesce(f"hot.{c}", f"rest.{c}").alias(c) for c in columns))


def _head(date: str) -> Column:
    """Header bytes of a record. Fields whose value is null are left out."""

    def lines(*fields: tuple[str, Column | str]) -> Column:
        return F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), v if isinstance(v, Column) else F.lit(v)) for name, v in fields))

    def page(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    url = F.col("url").cast("string")
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("size").cast("string"))), F.lit(END)
    )
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    warc = lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", page("page_id")),
        ("WARC-Date", date),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, page("refers_to"))),
        ("WARC-Profile", F.when(revisit, IDENTICAL)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", block.cast("string")),
    )
    return F.concat(F.lit("WARC/1.1\r\n"), warc, F.lit(END), http).cast("binary")


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``), one record a row, in a new folder.

    A null text has an empty payload. A row without a ``page_id`` is a revisit if
    a row with one has its payload. Rows that repeat the smallest ``page_id`` of a
    payload are all responses; the payload is still stored once. A null ``url``
    gives a record without target. An empty table gives an empty archive."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    digest = F.sha2(payload, 256).alias("digest")
    found = saved(pages.select("page_id", "url", digest, F.length(payload).alias("size")), "page-digests")
    shared = found.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    records = join_by_digest(found, saved(shared.where("n > 1"), "shared-payloads"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    heads = records.withColumn("refers_to", refers_to).select(F.when(F.col("refers_to").isNull(), F.col("digest")).alias("digest"), _head(date).alias("head"))
    heads.write.parquet(f"{folder}/heads")
    # Number of responses with each payload: only short ones can have more than a few.
    n = F.when(F.length(F.first("payload")) < LEAST_SHARED, F.count("*")).otherwise(1).alias("n")
    payloads = pages.select(digest, payload.alias("payload")).groupBy("digest").agg(F.first("payload").alias("payload"), n)
    payloads.write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: ``head`` (header bytes) and ``payload`` (null for
    revisits). Fails if a payload is missing or doesn't have its digest."""
    heads = spark.read.schema("digest string, head binary").parquet(f"{folder}/heads")
    payloads = spark.read.schema("digest string, payload binary, n long").parquet(f"{folder}/payloads")
    records = join_by_digest(heads, payloads)
    intact = F.coalesce(F.sha2("payload", 256) == F.col("digest"), F.lit(False))
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")
    return records.select("head", F.when(F.col("digest").isNull(), None).when(intact, F.col("payload")).otherwise(damaged).alias("payload"))


def write_warc_files(spark: SparkSession, folder: str, target: str, compression: str = "gzip") -> None:
    """Write the records of an archive as WARC files that other tools can read."""
    record = F.concat("head", F.coalesce("payload", F.lit(b""))).cast("string")
    read_archive(spark, folder).select(record).write.option("lineSep", END).option("compression", compression).text(target)


def header(name: str) -> Column:
    """The value of a WARC header field of a record, null if it has none."""
    value = F.regexp_extract(F.col("head").cast("string"), f"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table, read the records back, and tell of each
    page how it was stored."""
    folder = scratch_path(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)

    def page(name: str) -> Column:
        return F.regexp_extract(header(name), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")

    size = F.regexp_extract(F.col("head").cast("string"), "\r\nContent-Length: ([0-9]+)\r\n\r\n$", 1).cast("long")
    return read_archive(spark, folder).select(
        page("WARC-Record-ID").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), size).alias("payload_bytes"),
        F.replace(header("WARC-Payload-Digest"), F.lit("sha256:"), F.lit("")).alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )
