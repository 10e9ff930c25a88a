"""Words of many texts at once, cut at given ASCII characters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def separators(between: bytes, breaking: bytes = b"") -> np.ndarray:
    """What each byte is: 0 part of a word, 1 between words, 2 between words that
    do not follow each other. Bytes of characters beyond ASCII are parts of words."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(between)] = 1
    kinds[list(breaking)] = 2
    return kinds


def split_words(texts: pa.Array, kinds: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of ``texts`` in order, with A-Z lower-cased.

    Returns the words, the row each is from, and the number of breaking
    characters before it. A null text has no words. Words never cross rows."""
    texts = texts.cast(pa.large_string()).fill_null("")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    kind = kinds[data]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = edges[:-1][edges[:-1] < edges[1:]]
    begins[first] = inside[first]
    at = np.flatnonzero(begins)
    letters = _LOWER[data[inside]]
    offsets = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    rows = np.searchsorted(edges, at, side="right") - 1
    breaks = np.cumsum(kind == 2, dtype=np.int32)[at]
    return words.dictionary_encode(), rows, breaks
