"""Archived pages: what is stored, what comes back, and WARC files of it."""

import gzip
import hashlib
import os

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rivulet.llm.web_archive import page_records, read_archive, write_archive, write_warc_files

EXPECTED = """
WITH p AS (SELECT page_id, coalesce(html, '') AS payload FROM '{0}'),
d AS (SELECT page_id, octet_length(encode(payload)) AS n, sha256(payload) AS digest FROM p),
f AS (SELECT *, CASE WHEN n >= 100 THEN min(page_id) OVER (PARTITION BY digest) ELSE page_id END AS first FROM d)
SELECT page_id, n, digest, CASE WHEN first = page_id THEN 'response' ELSE 'revisit' END,
       CASE WHEN first <> page_id THEN first END
FROM f
"""
PAGES = "page_id long, url string, html string, digest string, head int, size int"
LONG = "é" * 60


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    got = sorted(tuple(r) for r in page_records(spark, folder).collect())
    assert got == sorted(duckdb.sql(EXPECTED.format(f"{folder}/pages.parquet")).fetchall())


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    # Made-up pages: shared, repeated, short, null and long texts, a URL with a line break.
    rows = [(5, "u\r\nWARC-Type: x", LONG), (3, None, LONG), (3, None, LONG), (None, "u", LONG), (9, "u", LONG + "!"), (1, "u", None)]
    rows += [(None, "v", "WARC/1.1\r\n\r\n"), (2, "v", "x" * 3_000_000)] + [(100 + i, "s", "short") for i in range(3000)]
    folder = str(tmp_path_factory.mktemp("archive") / "a")
    write_archive(spark.createDataFrame([(*r, "", 0, 0) for r in rows], PAGES), folder)
    return folder, rows


def test_each_payload_is_stored_once(spark, archive):
    folder, rows = archive
    payloads = [bytes(r.payload) for r in spark.read.parquet(f"{folder}/payloads").collect()]
    assert sorted(payloads) == sorted({(html or "").encode() for *_, html in rows})
    records = read_archive(spark, folder).collect()
    assert len(records) == len(rows)
    assert sum(r.payload is None for r in records) == 2
    assert all(r.payload is not None or b"Refers-To: <urn:page:3>" in r["head"] for r in records)


def records_of(data):
    """Split WARC bytes by the stated lengths."""
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        length = int(fields[b"Content-Length"])
        yield head.split(b"\r\n")[0], fields, rest[:length]
        assert rest[length : length + 4] == b"\r\n\r\n"
        data = rest[length + 4 :]


def test_warc_files_hold_the_records(spark, archive, tmp_path):
    folder, rows = archive
    write_warc_files(spark, folder, str(tmp_path / "warc"))
    found = []
    for name in os.listdir(tmp_path / "warc"):
        if name.startswith("part-"):
            found += records_of(gzip.open(tmp_path / "warc" / name).read())
    assert len(found) == len(rows)
    for version, fields, block in found:
        assert version == b"WARC/1.1"
        payload = block.partition(b"\r\n\r\n")[2]
        if fields[b"WARC-Type"] == b"response":
            assert fields[b"WARC-Payload-Digest"] == b"sha256:" + hashlib.sha256(payload).hexdigest().encode()
        else:
            assert payload == b"" and fields[b"WARC-Refers-To"] == b"<urn:page:3>"


def test_damage_is_noticed(spark, tmp_path):
    folder = str(tmp_path / "a")
    write_archive(spark.createDataFrame([(1, "u", LONG)], "page_id long, url string, html string"), folder)
    table = spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.lit(b"other")).collect()
    spark.createDataFrame(table, "digest string, payload binary, n long").write.mode("overwrite").parquet(f"{folder}/payloads")
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, folder).collect()


def test_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGES), str(tmp_path / "a"))
    assert read_archive(spark, str(tmp_path / "a")).collect() == []
