"""Document quality by a byte-level convolutional network in numpy.

A text is read as bytes in blocks of 8. Filters look at every pair of
neighbouring blocks, so their 16-byte windows overlap and cover the whole text;
each filter keeps its strongest response, and the responses are combined into
one probability. Long texts are read in pieces that share a block, which changes
nothing in the result and bounds memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rivulet.llm.support import held_out, map_arrow, slices, unused, with_columns, without
from rivulet.sources.tables import read_table

BLOCK = 8
#: Blocks of a text that are read at once.
PIECE_BLOCKS = 1 << 13


@dataclass
class ByteNetwork:
    """Weights: ``embed`` (256 x d), ``filters`` (two blocks x outputs), their
    ``bias``, and the final ``out`` weights with ``prior``."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    prior: float

    def responses(self, blocks: np.ndarray) -> np.ndarray:
        """Response of each filter to each pair of neighbouring blocks."""
        seen = self.embed[blocks].reshape(len(blocks), -1)
        n = self.filters.shape[2]
        both = seen @ np.concatenate([self.filters[0], self.filters[1]], axis=1)
        return both[:-1, :n] + both[1:, n:]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        best = np.full((len(texts), len(self.bias)), -np.inf, np.float32)
        pending, owners, size = [], [], 0
        for i, text in enumerate(texts):
            blocks = as_blocks(text)
            for start in range(0, len(blocks) - 1, PIECE_BLOCKS):
                piece = blocks[start : start + PIECE_BLOCKS + 1]
                pending.append(piece)
                owners.append(i)
                size += len(piece)
                if size >= PIECE_BLOCKS:
                    self._pool(pending, owners, best)
                    pending, owners, size = [], [], 0
        if pending:
            self._pool(pending, owners, best)
        return 1 / (1 + np.exp(-(np.tanh(best + self.bias) @ self.out + self.prior).astype(np.float64)))

    def _pool(self, pieces: list[np.ndarray], owners: list[int], best: np.ndarray) -> None:
        found = self.responses(np.concatenate(pieces))
        ends = np.cumsum([len(p) for p in pieces])
        found[ends[:-1] - 1] = -np.inf  # windows over two texts
        np.maximum.at(best, owners, np.maximum.reduceat(found, [0, *ends[:-1]], axis=0))


def as_blocks(text: bytes) -> np.ndarray:
    """The text as rows of 8 bytes, two rows at least, filled up with zeros."""
    n = max(2, -(-len(text) // BLOCK))
    return np.frombuffer(text.ljust(n * BLOCK, b"\0"), np.uint8).reshape(n, BLOCK)


def train(texts: list[bytes], labels: np.ndarray, width: int = 8, filters: int = 32, steps: int = 1500, seed: int = 11) -> ByteNetwork:
    """Fit a network by ``steps`` batches of stochastic gradient descent with
    Adam, however many texts there are; repeats exactly."""
    rng = np.random.default_rng(seed)
    good = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.99
    shapes = {"embed": (256, width), "filters": (2, BLOCK * width, filters), "bias": (filters,), "out": (filters,)}
    spread = {"embed": 0.3, "filters": 0.1, "bias": 0.0, "out": 0.2}
    start = {k: rng.normal(0, s, shapes[k]).astype(np.float32) for k, s in spread.items()}
    net = ByteNetwork(**start, prior=float(np.log(good / (1 - good))))
    if len(set(labels.tolist())) < 2:
        net.out[:] = 0
        return net
    blocks = [as_blocks(t) for t in texts]
    moments = {k: (np.zeros(s, np.float32), np.zeros(s, np.float32)) for k, s in (shapes | {"prior": ()}).items()}
    step, batch = 0, 8
    while step < steps:
        order = rng.permutation(len(blocks))
        for at in range(0, len(order), batch):
            grads = {k: np.zeros(s, np.float32) for k, s in (shapes | {"prior": ()}).items()}
            chosen = order[at : at + batch]
            for i in chosen:
                _add_gradient(net, blocks[i], labels[i], grads)
            step += 1
            rate = 0.004 * max(0.02, 1 - step / steps)
            for k, g in grads.items():
                g = g / len(chosen)
                m, v = moments[k]
                m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                moments[k] = m, v
                change = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                setattr(net, k, getattr(net, k) - (float(change) if k == "prior" else change.astype(np.float32)))
    return net


def _add_gradient(net: ByteNetwork, blocks: np.ndarray, label: int, grads: dict[str, np.ndarray]) -> None:
    found = net.responses(blocks)
    at = found.argmax(axis=0)
    pooled = np.tanh(found[at, np.arange(len(at))] + net.bias)
    error = 1 / (1 + np.exp(-(pooled @ net.out + net.prior))) - label
    grads["prior"] += error
    grads["out"] += error * pooled
    back = error * net.out * (1 - pooled**2)
    grads["bias"] += back
    for half in (0, 1):
        rows = blocks[at + half]  # the winning window of each filter
        seen = net.embed[rows].reshape(len(at), -1)
        grads["filters"][half] += (seen * back[:, None]).T
        np.add.at(grads["embed"], rows, (net.filters[half].T * back[:, None]).reshape(len(at), BLOCK, -1))


def learn(docs: DataFrame, labels: DataFrame, usable: Column, most_documents: int = 6000, most_bytes: int = 20_000) -> ByteNetwork:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) where ``usable``.

    Takes ``most_documents`` labelled documents at random (by a hash of the id),
    none longer than ``most_bytes`` bytes; these bounds keep the sample small
    enough for one process. Null labels are left out. Without labels of both kinds, every
    text gets the share of good labels."""
    known = labels.where(usable & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= most_bytes)
    rows = texts.join(F.broadcast(sample), "doc_id").select("doc_id", F.encode("text", "UTF-8").alias("text"), "quality").toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    return train([bytes(t) for t in rows["text"]], rows["quality"].to_numpy(np.int64))


def score(docs: DataFrame, network: ByteNetwork, column: str = "score") -> DataFrame:
    """Add each whole text's probability of being good; other columns stay.

    Null is scored as the empty text. A column already named ``column`` is replaced."""
    kept = without(docs.schema, column)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = network.score([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, column])

    return map_arrow(docs.select(*(f"`{f.name}`" for f in kept)), apply, with_columns(kept, **{column: DoubleType()}))


def without_poor_documents(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, all columns unchanged;
    the network learns from every label."""
    column = unused("quality_score", docs)
    return score(docs, learn(docs, labels, F.lit(True)), column).where(F.col(column) >= least).select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    apart = held_out(F.col("doc_id"), 4, 2)
    network = learn(docs, read_table(spark, data_dir, "labels"), ~apart)
    return score(docs, network).select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
