"""Licence notices in documents, found by the Dice coefficient of word bigrams.

Texts and templates are normalized: lower case, ASCII letters and digits only.
Each template is compared with the passages of a document that are as long as
the template, wherever they begin; the score is twice the number of different
bigrams they share over the number both have. Sizes bound that score before any
passage is compared: a document with too few bigrams in all, or too few that the
template has, cannot reach the limit, and such templates are skipped.

Notices of related licences differ in a word or two, so a passage often reaches
the limit for several. Where passages overlap, only the licence stays whose
template has the most bigrams for it, less those that speak against it. Unlike
the score, this prefers a whole notice to a shorter one that it contains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.licence_templates import SAME_WORDS, TEMPLATES
from rivulet.llm.support import map_arrow, slices
from rivulet.sources.tables import read_table

_WORDS = re.compile(r"[a-z0-9]+")


def normalized(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


class TemplateMatcher:
    """Compares texts with templates, given as (licence, text)."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        alike = {(name, *(SAME_WORDS.get(w, w) for w in normalized(t))) for name, t in templates}
        self.licences, words = zip(*((name, t) for name, *t in sorted(alike)))
        self.least = least
        self.vocabulary = {w: i + 1 for i, w in enumerate(sorted({w for t in words for w in t}))}
        self._width = len(self.vocabulary) + 1
        self.bigrams = []
        for t in words:
            ids = np.array([self.vocabulary[w] for w in t])
            self.bigrams.append(np.unique(ids[:-1] * self._width + ids[1:]))
        self.vocabulary |= {w: self.vocabulary[same] for w, same in SAME_WORDS.items() if same in self.vocabulary}
        self.lengths = [len(t) - 1 for t in words]
        # Fewer shared bigrams than this cannot reach the limit, however few others a passage has.
        self._needed = np.array([least * len(own) / (2 - least) - 1e-9 for own in self.bigrams])
        self._known = np.zeros(self._width**2, bool)
        self._known[np.concatenate(self.bigrams)] = True
        holders: dict[int, list[int]] = {}
        for i, own in enumerate(self.bigrams):
            for bigram in own.tolist():
                holders.setdefault(bigram, []).append(i)
        self._holders = {bigram: np.array(found) for bigram, found in holders.items()}

    def _passages(self, pairs: np.ndarray) -> Iterator[tuple[int, float, str, int, int, int]]:
        """Passages that score ``least`` or more: bigrams for less bigrams against
        the licence, score, licence, first word, and the range of shared bigrams."""
        at = np.flatnonzero(self._known[pairs])
        if not len(at):
            return
        shared = np.bincount(np.concatenate([self._holders[b] for b in np.unique(pairs[at]).tolist()]), minlength=len(self.bigrams))
        for t in np.flatnonzero(shared >= self._needed).tolist():
            own, size = self.bigrams[t], min(self.lengths[t], len(pairs))
            hits = at[np.isin(pairs[at], own)]
            last = np.searchsorted(hits, hits + size)
            for i in np.flatnonzero(last - np.arange(len(hits)) >= self._needed[t]).tolist():
                start = min(int(hits[i]), len(pairs) - size)
                passage = np.unique(pairs[start : start + size])
                both = len(np.intersect1d(passage, own, assume_unique=True))
                score = 2 * both / (len(passage) + len(own))
                if score >= self.least:
                    first, end = hits[np.searchsorted(hits, start)], hits[last[i] - 1] + 1
                    yield 3 * both - len(passage) - len(own), score, self.licences[t], start, int(first), int(end)

    def matches(self, text: str) -> Iterator[tuple[str, float, int]]:
        """(licence, best score, first word of that passage) for each licence
        that is the nearest to a passage and scores ``least`` or more there."""
        ids = np.array([self.vocabulary.get(w, 0) for w in normalized(text)], np.int64)
        if len(ids) < 2:
            return
        pairs = ids[:-1] * self._width + ids[1:]
        taken = np.zeros(len(pairs), bool)
        found: dict[str, tuple[float, int]] = {}
        for _, score, licence, start, first, end in sorted(self._passages(pairs), key=lambda p: (-p[0], -p[1], p[3], p[2])):
            if taken[first:end].any():
                continue
            taken[first:end] = True
            if score > found.get(licence, (0.0, 0))[0]:
                found[licence] = score, start
        for licence, (score, start) in sorted(found.items()):
            yield licence, score, start


def scan(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """Licences found in each whole text: ``doc_id``, ``licence``, ``score`` (the
    best Dice coefficient), ``word`` (position of that passage's first word).

    One row per document row and licence; documents without a notice give none,
    nor do null or empty texts. ``templates`` of fewer than two words are ignored."""
    usable = [t for t in (TEMPLATES if templates is None else templates) if len(normalized(t[1])) > 1]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TemplateMatcher(usable, least) if usable else None
        for batch in slices(batches) if matcher else ():
            rows = [
                (doc_id, *match)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for match in matcher.matches(text or "")
            ]
            if rows:
                types = (pa.int64(), pa.string(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "licence", "score", "word"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), apply, "doc_id long, licence string, score double, word long")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan(read_table(spark, data_dir, "documents"))
