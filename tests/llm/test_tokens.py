"""Encoding, decoding and token files, held against the tokenizers library."""

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from tokenizers import Tokenizer

from rivulet.llm.bpe import WordBpe, encode_and_decode
from rivulet.llm.support import tokenizer_dir
from rivulet.llm.text_chunks import ChunkEncoder
from rivulet.llm.token_files import TokenFileWriter, read_token_file, read_token_files, token_file_contents, write_token_files

TEXTS = [
    None,
    "",
    " \n\t ",
    "Hello world's 42 DON'T",
    "a<|endoftext|>b <|startoftext|>",
    "x\x1cy \x1f",
    "é é ΣΑΣ İstanbul \U0001f600!!",
    "ab" * 4000,
    "the cat " * 3000,
    "Word, word. WORD!! word*** (word) don't, <|ENDOFTEXT|> H\u0331a <|word|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(tokenizer_dir(), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def test_ids_and_decoded_text_equal_the_library(spark, vocabulary, library):
    # The table has a column of the name that the operator adds, and a repeated row.
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, TEXTS[3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, IDS string")
    got = {r.doc_id: r for r in encode_and_decode(docs, vocabulary).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == want
        assert got[i].decoded == library.decode(want, skip_special_tokens=False)
        assert got[i].text == text


def test_short_and_long_words_merge_alike(vocabulary):
    codec = WordBpe(vocabulary)
    for word in ("a", "aaaaaaaaaaaa", "thththering", "ousness" * 6):
        ids = [codec._inner[b] for b in word.encode()[:-1]] + [codec._last[word.encode()[-1]]]
        assert codec._merge_short(list(ids)) == codec._merge_long(list(ids))


def test_chunks_are_remembered_across_a_small_limit():
    calls = []

    def encode(chunks):
        calls.extend(chunks)
        return [np.array([len(c)], "<u4").tobytes() for c in chunks]

    encoder = ChunkEncoder(encode, limit=2)
    for _ in range(2):
        assert encoder.encode(pa.array(["a bb a", None, "ccc bb"])).to_pylist() == [[1, 2, 1], [], [3, 2]]
    assert sorted(calls) == ["a", "bb", "ccc"]


def test_token_files_hold_the_stream_in_id_order(spark, vocabulary, library):
    rows = [(9 - i, t) for i, t in enumerate(TEXTS)] + [(None, "null id"), (4, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r)[:4] for r in token_file_contents(docs, vocabulary).collect()]
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(got, key=lambda r: r[1]) == want


def test_wanted_documents_are_read_alone(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([(i, f"word {i}") for i in range(20)], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "ids"), vocabulary)
    assert {r.doc_id for r in read_token_files(spark, str(tmp_path / "ids"), [3, 17, 99]).collect()} == {3, 17}


def test_empty_table_gives_no_documents(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_file_contents(docs, vocabulary).count() == 0
    assert encode_and_decode(docs, vocabulary).count() == 0


def test_file_is_seekable_zstandard_and_damage_is_noticed():
    out = io.BytesIO()
    writer = TokenFileWriter(out)
    parts = [np.arange(n, dtype="<u4").tobytes() for n in (5, 0, 3000)]
    for i, ids in enumerate(parts):
        writer.add(i, ids)
    writer.finish()
    data = out.getvalue()
    # Any Zstandard reader can read the frames one after another.
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read() == b"".join(parts)
    entries = np.frombuffer(data[-9 - 4 * 12 : -9], "<u4").reshape(4, 3)
    assert entries[2, 2] == xxhash.xxh64_intdigest(parts[2]) & 0xFFFFFFFF
    assert [ids for _, _, ids in read_token_file(io.BytesIO(data))] == parts

    class Watched(io.BytesIO):
        fetched = 0

        def read(self, n=-1):
            got = super().read(n)
            Watched.fetched += len(got)
            return got

    assert [(d, at) for d, at, _ in read_token_file(Watched(data), {0})] == [(0, 0)]
    assert Watched.fetched < len(data) / 2
    damaged = bytearray(data)
    damaged[entries[0, 0] + entries[1, 0] + 30] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(read_token_file(io.BytesIO(bytes(damaged))))
    with pytest.raises(ValueError):
        list(read_token_file(io.BytesIO(data[:-1])))


def test_every_character_has_the_ids_of_the_library(vocabulary, library):
    codec = WordBpe(vocabulary)
    points = [p for p in range(0x110000) if not 0xD800 <= p < 0xE000 and not chr(p).isspace()]
    texts = [f"a{chr(p)}b" for p in points]
    want = library.encode_batch_fast(texts, add_special_tokens=False)
    assert [hex(p) for p, t, w in zip(points, texts, want) if codec.encode_chunk(t) != w.ids] == []
