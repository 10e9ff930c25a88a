"""Language identification from averaged hashed subword embeddings.

Subwords are runs of 2 to 4 bytes of lower-cased words, a space marking where a
word begins or ends. Each is hashed to a row of an embedding table; the rows'
average goes through a linear softmax. Both are trained by stochastic gradient
descent in numpy. Part of the sample calibrates the probabilities and the score
below which a prediction counts as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.support import held_out, map_arrow, slices
from rivulet.sources.tables import read_table

UNDETERMINED = "und"
ROWS = 1 << 16
SIZES = (2, 3, 4)
_LETTER = regex.compile(r"\p{L}")
#: Lower-cased ASCII letters and all bytes of other characters stay; the rest are spaces.
_FOLD = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def subwords(text: np.ndarray) -> Iterator[np.ndarray]:
    """For each subword size, the table row of the subword at each position;
    ``ROWS`` where it would span a space or hold nothing else."""
    folded = _FOLD[text]
    space = folded == 32
    for size in SIZES:
        n = len(text) - size + 1
        if n <= 0:
            continue
        value = np.zeros(n, np.uint32)
        for i in range(size):
            value = value * np.uint32(0x01000193) ^ folded[i : i + n]
        value *= np.uint32(0x9E3779B1)
        rows = (value >> np.uint32(16)).astype(np.int32)
        inner = space[1 : n + 1].copy() if size > 2 else space[:n] & space[1 : n + 1]
        for i in range(2, size - 1):
            inner |= space[i : i + n]
        rows[inner] = ROWS
        yield rows


@dataclass
class LanguageModel:
    """``table`` holds each subword's logits (embedding times softmax weights)
    and, in its last column, 1 for subwords that count."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least: float

    def logits(self, texts: list[bytes]) -> np.ndarray:
        """Average logits of each text; very long texts are read in pieces."""
        sums = np.zeros((len(texts), self.table.shape[1]))
        step = 1 << 18
        for i, text in enumerate(texts):
            data = np.frombuffer(b" " + text + b" ", np.uint8)
            for start in range(0, len(data), step):
                for size, rows in zip(SIZES, subwords(data[start : start + step + max(SIZES) - 1])):
                    sums[i] += self.table[rows[:step]].sum(axis=0, dtype=np.float64)
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1) + self.bias

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        odds = softmax(self.logits(texts))
        best = odds.argmax(axis=1)
        return [self.languages[b] for b in best], odds[np.arange(len(best)), best]


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], width: int = 8, epochs: int = 8, rejected: float = 0.01, seed: int = 5) -> LanguageModel:
    """Fit, then calibrate on every fifth text: a temperature for the odds, and
    the score that the share ``rejected`` of them falls below. A short
    passage of each text is learnt as well, so that short texts are known."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    goal = np.array([languages.index(x) for x in labels], np.int64)
    embed = rng.normal(0, 0.1, (ROWS + 1, width)).astype(np.float32)
    weights, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    examples = []
    for i, text in enumerate(texts):
        if i % 5 == 4:
            continue
        words = text.split()
        at = int(rng.integers(0, len(words))) if words else 0
        for part in (text, b" ".join(words[at : at + int(rng.integers(1, 12))])):
            rows = list(subwords(np.frombuffer(b" " + part + b" ", np.uint8)))
            rows, counts = np.unique(np.concatenate(rows), return_counts=True) if rows else ([], [])
            rows, counts = np.asarray(rows)[: len(rows) - (len(rows) > 0 and rows[-1] == ROWS)], np.asarray(counts, np.float32)
            if len(rows):
                examples.append((rows, counts[: len(rows)] / counts[: len(rows)].sum(), goal[i]))
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for j in rng.permutation(len(examples)):
            rows, share, label = examples[j]
            mean = share @ embed[rows]
            error = softmax((mean @ weights + bias)[None])[0]
            error[label] -= 1
            back = weights @ error
            weights -= rate * 0.2 * np.outer(mean, error)
            bias -= rate * 0.01 * error
            embed[rows] -= (rate * share)[:, None] * back
    table = np.zeros((ROWS + 1, len(languages) + 1), np.float32)
    table[:ROWS, :-1], table[:ROWS, -1] = embed[:ROWS] @ weights, 1
    model = LanguageModel(languages, table, bias, 0.0)
    check = list(range(4, len(texts), 5))
    if check and len(languages) > 1:
        logits = model.logits([texts[i] for i in check])
        right = np.arange(len(check)), goal[check]
        loss = lambda scale: -np.log(softmax(logits * scale)[right] + 1e-12).mean()
        scale = min((0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0), key=loss)
        model.table[:, :-1] *= np.float32(scale)
        model.bias = bias * scale
        model.least = float(np.quantile(softmax(logits * scale).max(axis=1), rejected))
    return model


def learn(docs: DataFrame, usable: Column, most_documents: int = 4000, most_bytes: int = 20_000) -> LanguageModel:
    """Train on documents with a ``lang`` where ``usable``: ``most_documents`` at
    random (by a hash of the id), none longer than ``most_bytes`` bytes, which
    bounds the sample for one process."""
    known = docs.where(usable & F.col("lang").isNotNull() & (F.octet_length("text") <= most_bytes))
    # Ids first, so that sorting never moves texts.
    ids = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    rows = known.join(F.broadcast(ids), "doc_id").select("doc_id", "lang", F.encode("text", "UTF-8").alias("text")).toPandas()
    rows = rows.sort_values(["doc_id", "lang", "text"])
    return train([bytes(t) for t in rows["text"]], rows["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row.

    A null text or one without a letter is ``und`` with score 0 and rejected, as is every text
    when the model knows no language. ``rejected`` marks predictions below the
    calibrated score; ``lang_pred`` still names the likeliest language."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            readable = [i for i, t in enumerate(texts) if t and model.languages and _LETTER.search(t)]
            names, scores, low = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
            if readable:
                found, odds = model.predict([texts[i].encode("utf-8", "replace") for i in readable])
                scores[readable], low[readable] = odds, odds < model.least
                for i, name in zip(readable, found):
                    names[i] = name
            columns = [batch.column("doc_id"), pa.array(names), pa.array(scores), pa.array(low)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_arrow(rows, apply, "doc_id long, lang_pred string, score double, rejected boolean")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    apart = held_out(F.col("doc_id"), 5, 0)
    found = identify(docs, learn(docs, ~apart))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score", "rejected")
