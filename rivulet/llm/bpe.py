"""Byte-pair encoding and decoding with word ends, from a public vocabulary file.

A word is held as two contiguous arrays: the symbols between its part boundaries
and the merge rank of every adjacent pair. The smallest rank is looked up again
and again, its boundary deleted and the two neighbouring ranks refreshed. Long
words, where repeated scans would be quadratic, keep the same ranks in a heap.

Normalization follows the vocabulary file: canonical composition, lower case
character by character, white space dropped; letters, single digits, English
contractions and runs of other characters are encoded apart.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from rivulet.llm.support import map_arrow, slices, tokenizer_dir, with_columns, without
from rivulet.llm.text_chunks import ChunkEncoder, pack_ids
from rivulet.sources.tables import read_table

#: Symbols up to which a word's ranks are scanned rather than kept in a heap.
SHORT_WORD = 48
_NO_MERGE = 1 << 60


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: printable Latin-1 bytes stand for themselves, the others take
    the code points from 256 on, in order."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def newer_letters() -> tuple[str, dict[int, str]]:
    """Where the tokenizers library's character tables differ from those here.

    Returns the letters and numbers that ``regex`` knows and the library doesn't,
    as ranges of a character set, and lower-case forms that Python doesn't know."""
    from tokenizers import Regex, normalizers, pre_tokenizers

    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    newer = [c for c in regex.findall(r"[\p{L}\p{N}]", everything) if unicodedata.category(c) == "Cn"]
    known = pre_tokenizers.Split(Regex(r"[\p{L}\p{N}]"), "removed", invert=True).pre_tokenize_str("".join(newer))
    points = sorted(set(map(ord, newer)) - {ord(c) for c, _ in known})
    starts = [p for p, q in zip(points, [-1, *points]) if p != q + 1]
    ends = [p for p, q in zip(points, [*points[1:], -1]) if q != p + 1]
    lower = normalizers.Lowercase()
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends)), {ord(c): lower.normalize_str(c) for c in newer}


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab = model["vocab"]
        end = model["end_of_word_suffix"]
        self._specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = re.compile("(" + "|".join(map(re.escape, self._specials)) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pieces = regex.compile(pattern)
        unknown, self._newer_lower = newer_letters()
        self._first_newer = chr(min(self._newer_lower, default=0x10FFFF))
        for name in ("\\p{L}", "\\p{N}") if unknown else ():
            pattern = pattern.replace(name, f"[{name}--[{unknown}]]")
        self._all_pieces = regex.compile(pattern, regex.V1)
        characters = byte_characters()
        self._inner = [vocab.get(c) for c in characters]
        self._last = [vocab.get(c + end) for c in characters]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self._merged = [vocab[a + b] for a, b in merges]
        tokens = {i: t for t, i in vocab.items()} | {i: t for t, i in self._specials.items()}
        self._tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])

    def encode_word(self, word: str) -> list[int]:
        """Ids of one normalized word."""
        data = word.encode("utf-8", "replace")
        ids = [self._inner[b] for b in data[:-1]] + [self._last[data[-1]]]
        ids = [i for i in ids if i is not None]
        return self._merge_short(ids) if len(ids) <= SHORT_WORD else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        rank_of, merged = self._ranks.get, self._merged
        ranks = [rank_of(pair, _NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks:
            best = min(ranks)
            if best == _NO_MERGE:
                break
            at = ranks.index(best)
            ids[at] = merged[best]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), _NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), _NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        ranks = self._ranks
        n = len(ids)
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], at, pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            rank, at, pair = heapq.heappop(heap)
            right = following[at]
            if right >= n or (ids[at], ids[right]) != pair:
                continue  # one of the two was merged meanwhile
            ids[at], ids[right] = self._merged[rank], -1
            following[at] = following[right]
            if following[at] < n:
                previous[following[at]] = at
            for left in (previous[at], at):
                if left >= 0 and following[left] < n:
                    pair = (ids[left], ids[following[left]])
                    if pair in ranks:
                        heapq.heappush(heap, (ranks[pair], left, pair))
        return [i for i in ids if i >= 0]

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a run of characters without white space."""
        ids: list[int] = []
        for part in self._special_split.split(chunk) if "<|" in chunk else (chunk,):
            if part in self._specials:
                ids.append(self._specials[part])
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part)
            lower = part.lower() if "\u03a3" not in part else "".join(c.lower() for c in part)
            pieces = self._pieces
            if not lower.isascii() and max(lower) >= self._first_newer:
                lower, pieces = lower.translate(self._newer_lower), self._all_pieces
            for word in pieces.findall(lower):
                ids += self.encode_word(word)
        return ids

    def encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        return (pack_ids(self.encode_chunk(c)) for c in chunks)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """For each list of ids their tokens, special ones included, joined by
        spaces."""
        tokens = self._tokens.take(ids.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), " ")


@lru_cache(maxsize=2)
def _codec(path: str) -> tuple[WordBpe, ChunkEncoder]:
    """One codec per worker process and file; it keeps what it has learnt of words."""
    codec = WordBpe(path)
    return codec, ChunkEncoder(codec.encode_chunks)


def encode_and_decode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (the text that the ids stand
    for) to each row.

    The other columns and the number of rows stay; existing columns named
    ``ids`` or ``decoded`` are replaced. A null or empty text has no ids and
    decodes to the empty text. Whole texts are encoded, whatever their length."""
    kept = without(docs.schema, ids, decoded)
    names = [f.name for f in kept]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, encoder = _codec(vocabulary)
        for batch in slices(batches, text, 2 << 20):
            found = encoder.encode(batch.column(text))
            yield pa.RecordBatch.from_arrays([*batch.columns, found, codec.decode(found)], [*names, ids, decoded])

    schema = with_columns(kept, **{ids: ArrayType(IntegerType()), decoded: StringType()})
    return map_arrow(docs.select(*(f"`{n}`" for n in names)), encode, schema)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the text
    they decode to, for comparing tokenizers without storing either."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_digests(docs, f"{tokenizer_dir()}/word_bpe_49k.json")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    coded = encode_and_decode(docs.select("doc_id", "text"), vocabulary)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
