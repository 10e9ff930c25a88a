"""Token ids of whole texts, computed once per distinct run of non-space
characters.

The word tokenizer drops white space and never forms a token across it, so a
text's ids are the ids of its chunks one after another. Running text repeats its
chunks, so remembering them saves most of the encoding work.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# str.split() also splits at the separators U+001C to U+001F, which are text here.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Vocabularies here are lower case, so lowering ASCII letters beforehand changes
# nothing unless a special token's spelling or a combining mark is near.
_CASED = "<\\||[\u0300-\u036f]"
# Words and the marks after them are encoded apart, so only words are worth
# remembering. Apostrophes can belong to either.
_WORD_AND_MARKS = "^(?P<word>[a-zß-öø-ÿ]+)(?P<marks>[!-&(-/:-@\\[-`{-~]+)$"
_CHUNK = re.compile("(?:[^\\s]|[\x1c-\x1f])+")


def chunks_of(text: str) -> list[str]:
    """The runs of characters between white space (the Unicode property)."""
    if _SEPARATORS.search(text):
        return _CHUNK.findall(text)
    return text.split()


def pack_ids(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class ChunkEncoder:
    """Encodes texts through ``encode_chunks``, which returns the packed ids of
    each given chunk.

    Remembers between ``limit`` and twice ``limit`` chunks, without the marks that
    follow a word: when the recent ones are that many, those not met since the last
    such moment are forgotten. Chunks over 64 characters are not remembered."""

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[bytes]], limit: int = 150_000):
        self._encode_chunks = encode_chunks
        self._limit = limit
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text as lists of 32-bit integers; null and empty texts have none."""
        texts = texts.cast(pa.string()).fill_null("")
        if not _holds(texts, _CASED):
            texts = pc.ascii_lower(texts)
        if _holds(texts, _SEPARATORS.pattern):
            chunks = pa.array(map(chunks_of, texts.to_pylist()), pa.list_(pa.string()))
        else:
            chunks = pc.utf8_split_whitespace(texts)
        chunks_in = np.concatenate([[0], np.cumsum(pc.list_value_length(chunks).to_numpy())])
        coded = chunks.flatten().dictionary_encode()
        placed = self._encode_distinct(coded.dictionary).take(coded.indices)
        return pa.ListArray.from_arrays(placed.offsets.take(pa.array(chunks_in)), placed.values)

    def _encode_distinct(self, chunks: pa.StringArray) -> pa.ListArray:
        """Ids of each chunk: those of its word, then those of the marks after it."""
        n = len(chunks)
        split = pc.extract_regex(chunks, _WORD_AND_MARKS)
        words = pc.coalesce(pc.struct_field(split, "word"), chunks)
        marks = pc.coalesce(pc.struct_field(split, "marks"), "")
        in_turn = np.arange(2 * n).reshape(2, n).T.ravel()
        parts = pa.concat_arrays([words, marks]).take(pa.array(in_turn)).dictionary_encode()
        packed = self._packed(_strings(parts.dictionary))
        ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4"), pa.int32()))
        lists = lists.take(parts.indices)
        return pa.ListArray.from_arrays(pa.array(lists.offsets.to_numpy()[::2]), lists.values)

    def _packed(self, parts: list[str]) -> list[bytes]:
        """Packed ids of different words and marks."""
        found = list(map(self._recent.get, parts))
        missing = [i for i, p in enumerate(found) if p is None]
        new = []
        for i in missing:
            found[i] = self._older.get(parts[i]) if parts[i] else b""
            if found[i] is None:
                new.append(i)
        if new:
            for i, p in zip(new, self._encode_chunks([parts[i] for i in new])):
                found[i] = p
        if len(self._recent) > self._limit:
            self._older, self._recent = self._recent, {}
        self._recent.update([(parts[i], found[i]) for i in missing if len(parts[i]) <= 64])
        return found


def _strings(chunks: pa.Array) -> list[str]:
    """The chunks as Python strings; none of them holds a line break."""
    if not len(chunks):
        return []
    return pc.binary_join(pa.ListArray.from_arrays([0, len(chunks)], chunks), "\n")[0].as_py().split("\n")


def _holds(texts: pa.Array, pattern: str) -> bool:
    return bool(pc.any(pc.match_substring_regex(texts, pattern)).as_py())
