"""Token-id files: documents in id order, one independent Zstandard frame each.

A file is a sequence of frames. Each document's ids (little-endian unsigned
32-bit integers, closed by an end id) form one frame with a content checksum.
Then follow a skippable frame with the document ids and a trailing seek table
with the compressed size, raw size and checksum of every frame, in the public
seekable Zstandard format. A reader fetches the tail, looks documents up and
decompresses only those.

Tasks write files under names of their own attempt; the ``index`` table beside
them, committed by Spark, lists the files that count. So a task that is repeated
after a lost executor leaves at most an unlisted file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.support import map_arrow, slices, tokenizer_dir
from rivulet.llm.text_chunks import ChunkEncoder, pack_ids
from rivulet.session import scratch_path
from rivulet.sources.tables import read_table

SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("raw", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("is_null", "u1")])
_FOOTER = struct.Struct("<IBI")
_BOUNDARY = "\x1e"


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a local path or a URI."""
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to an open binary stream; memory holds only the seek table."""

    def __init__(self, stream, level: int = 1):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True, write_content_size=True)
        self._entries: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._compressor.compress(ids)
        self._stream.write(frame)
        self._entries.append((len(frame), len(ids), _checksum(ids)))
        self._documents.append((doc_id or 0, doc_id is None))

    def finish(self) -> None:
        documents = np.array(self._documents, _DOCUMENT).tobytes()
        self._stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(documents)) + documents)
        self._entries.append((len(documents) + 8, 0, _checksum(b"")))
        table = np.array(self._entries, _ENTRY).tobytes()
        self._stream.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + _FOOTER.size) + table)
        self._stream.write(_FOOTER.pack(len(self._entries), WITH_CHECKSUMS, SEEKABLE_MAGIC))


def read_token_file(source, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """Documents of one file as (doc_id, ids before it in the file, packed ids).

    ``source`` is a seekable binary file. With ``wanted``, only the frames of
    those documents are read and decompressed. A damaged file raises ValueError."""
    source.seek(0, 2)
    size = source.tell()
    source.seek(size - _FOOTER.size)
    n, flags, magic = _FOOTER.unpack(source.read(_FOOTER.size))
    if magic != SEEKABLE_MAGIC or flags != WITH_CHECKSUMS:
        raise ValueError("no seek table at the end of the file")
    source.seek(size - _FOOTER.size - n * _ENTRY.itemsize)
    entries = np.frombuffer(source.read(n * _ENTRY.itemsize), _ENTRY)
    starts = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)])
    before = np.concatenate([[0], np.cumsum(entries["raw"], dtype=np.int64)]) // 4
    source.seek(int(starts[-2]) + 8)
    documents = np.frombuffer(source.read(int(entries["packed"][-1]) - 8), _DOCUMENT)
    decompressor = zstandard.ZstdDecompressor()
    at = None
    for i, (doc_id, is_null) in enumerate(documents.tolist()):
        if wanted is not None and (is_null or doc_id not in wanted):
            continue
        if at != starts[i]:
            source.seek(int(starts[i]))
        ids = decompressor.decompress(source.read(int(entries["packed"][i])))
        at = starts[i + 1]
        if _checksum(ids) != entries["checksum"][i]:
            raise ValueError(f"checksum of document {doc_id} differs")
        yield None if is_null else doc_id, int(before[i]), ids


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # Chunks are encoded as one text. Between them stands a separator character
    # that is a word of its own; chunks that hold it are encoded apart.
    (boundary,) = tokenizer.encode(_BOUNDARY, add_special_tokens=False).ids

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        joined = tokenizer.encode_batch_fast([f" {_BOUNDARY} ".join(c for c in chunks if _BOUNDARY not in c)], add_special_tokens=False)
        ids = np.array(joined[0].ids, "<u4")
        cuts = np.flatnonzero(ids == boundary)
        packed = ids.tobytes()
        pieces = iter([packed[4 * a : 4 * b] for a, b in zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)])])
        return [
            pack_ids(tokenizer.encode(c, add_special_tokens=False).ids) if _BOUNDARY in c else next(pieces) for c in chunks
        ]

    return ChunkEncoder(encode_chunks, limit=300_000)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 1) -> None:
    """Encode every whole text and write the ids in ascending ``doc_id`` order.

    Files follow each other in id order, and so do the documents in a file; null
    ids come first, rows that repeat an id stay together in text order. A null or
    empty text is written as the end id alone. An empty table gives an empty
    index. ``folder`` must be on storage that all executors share."""
    ends = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        store, root = open_store(folder)
        name = f"ids-{uuid.uuid4().hex}.zst"
        writer = stream = None
        n_docs = n_ids = 0
        first = None
        for batch in slices(batches):
            found = encoder.encode(batch.column("text"))
            values, offsets = found.values.to_numpy(), found.offsets.to_pylist()
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets, offsets[1:]):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    stream = store.open_output_stream(f"{root}/{name}", compression=None)
                    writer, first = TokenFileWriter(stream), doc_id
                writer.add(doc_id, values[a:b].astype("<u4").tobytes() + ends)
                n_docs, n_ids = n_docs + 1, n_ids + b - a + 1
        if writer is not None:
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [name], "first_doc_id": pa.array([first], pa.int64()), "n_docs": [n_docs], "n_ids": [n_ids]}
            )

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    map_arrow(ordered, write, "file string, first_doc_id long, n_docs long, n_ids long").write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, wanted: Iterable[int] | None = None) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start`` (ids of all
    documents before it), ``ids`` (packed, with the end id).

    ``wanted`` is a short list of document ids to fetch; without it every
    document is read. Each file is read by one task."""
    index = spark.read.parquet(f"{folder}/index")
    by_id = Window.orderBy(F.col("first_doc_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = index.select("file", F.coalesce(F.sum("n_ids").over(by_id), F.lit(0)).alias("start"))
    chosen = None if wanted is None else set(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            doc_ids, starts, ids = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"]
            )

        for given in batches:
            for name, start in zip(given.column("file").to_pylist(), given.column("start").to_pylist()):
                rows, size = [], 0
                with store.open_input_file(f"{root}/{name}") as source:
                    for doc_id, before, ids in read_token_file(source, chosen):
                        rows.append((doc_id, start + before, ids))
                        size += len(ids)
                        if size > 4 << 20 or len(rows) == 5000:
                            yield batch(rows)
                            rows, size = [], 0
                if rows:
                    yield batch(rows)

    return map_arrow(files.repartition(max(1, index.count())), read, "doc_id long, start long, ids binary")


def token_file_contents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Write token files of ``docs`` and describe each document from what they hold."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "token-files")
    write_token_files(docs, folder, vocabulary)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table, read back and checked: each
    document's position in the id stream, number of ids and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return token_file_contents(docs, f"{tokenizer_dir()}/word_bpe_49k.json")
