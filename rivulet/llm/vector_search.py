"""Nearest vectors by Euclidean distance, with a vantage-point tree per shard.

Rows are dealt into shards of bounded size. Each shard is built into a tree:
the rows of a node are split in half by their distance from one of them, the
vantage point. By the triangle inequality a half can hold no nearer row than its
distance bounds allow, so a search skips halves whose bound, times a factor,
exceeds the worst of the nearest rows found so far. With factor 1 nothing is
lost; larger factors skip more.

Every query visits every shard; queries and rows of a shard meet in one task,
rows first, so that a task holds one shard and one batch of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.support import map_arrow
from rivulet.llm.vectors import matrices, runs, usable_rows
from rivulet.sources.tables import read_table

LEAF = 256


class VantageTree:
    """A tree over the rows of ``points``; ``ids`` name them."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, seed: int = 0):
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], points[order]
        self.squares = (self.points**2).sum(axis=1)
        self._rng = np.random.default_rng(seed)
        self._root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return np.sort(rows)
        centre = self.points[self._rng.choice(rows)]
        distance = np.sqrt(((self.points[rows] - centre) ** 2).sum(axis=1))
        half = len(rows) // 2
        order = np.argpartition(distance, half)
        parts = order[:half], order[half:]  # equal distances may fall on either side
        return centre, [(distance[p].min(), distance[p].max(), self._build(rows[p])) for p in parts]

    def search(self, names: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest rows of each query but those with
        its own name, nearest first, ties by id; missing ones are infinitely far."""
        found = np.full((len(queries), k), np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
        self._visit(self._root, np.arange(len(queries)), names, queries, found, factor)
        return found

    def _visit(self, node, asked: np.ndarray, names, queries, found, factor: float) -> None:
        if isinstance(node, np.ndarray):
            self._scan(node, asked, names, queries, found)
            return
        centre, halves = node
        distance = np.sqrt(((queries[asked] - centre) ** 2).sum(axis=1))
        bounds = np.array([np.maximum(np.maximum(low - distance, distance - high), 0) for low, high, _ in halves])
        middle = (halves[0][1] + halves[1][0]) / 2
        nearer = (distance > middle).astype(int)
        for turn in (0, 1):  # each query looks into its nearer half first
            for half in (0, 1):
                mine = (nearer == half) if turn == 0 else (nearer != half)
                open_ = mine & (bounds[half] * factor <= found[0][asked, -1])
                if open_.any():
                    self._visit(halves[half][2], asked[open_], names, queries, found, factor)

    def _scan(self, rows: np.ndarray, asked: np.ndarray, names, queries, found) -> None:
        """Compare all rows of a leaf: a matrix product picks those that may be
        near enough, their distances are then computed exactly."""
        best, ids = found
        k = best.shape[1]
        own, points = queries[asked], self.points[rows]
        squares = (own**2).sum(axis=1)[:, None] + self.squares[rows]
        rough = squares - 2 * own @ points.T
        rough[names[asked][:, None] == self.ids[rows]] = np.inf
        limit = np.partition(rough, min(k, len(rows)) - 1, axis=1)[:, min(k, len(rows)) - 1]
        limit = np.minimum(limit, best[asked, -1] ** 2)
        q, r = np.nonzero((rough <= (limit + 1e-9 * squares.max(axis=1))[:, None]) & (rough < np.inf))
        if not len(q):
            return
        exact = np.sqrt(((own[q] - points[r]) ** 2).sum(axis=1))
        touched = np.unique(q)
        q = np.concatenate([q, np.repeat(touched, k)])
        exact = np.concatenate([exact, best[asked[touched]].ravel()])
        name = np.concatenate([self.ids[rows][r], ids[asked[touched]].ravel()])
        order = np.lexsort((name, exact, q))
        q, exact, name = q[order], exact[order], name[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        keep = place < k
        best[asked[q[keep]], place[keep]], ids[asked[q[keep]], place[keep]] = exact[keep], name[keep]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 3.0, shard_rows: int = 16_384) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query: ``query_id``, ``rank`` (from
    1), ``id``, ``score`` (Euclidean distance in double precision).

    Both tables have ``id`` and ``vector``; see ``usable_rows``. A query never
    finds rows with its own id, nor vectors of another length. Ties go to the
    smaller id; if fewer than ``k`` rows remain, all are returned. Rows that
    repeat an id are all searched; of repeated queries the smallest vector
    counts. ``factor`` 1 finds exactly the nearest rows, larger values are
    faster and may miss some."""
    shards = max(1, -(-vectors.count() // shard_rows))
    rows = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), "id", "vector")
    asked = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("asks"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, trees = None, {}, None
        for batch in batches:
            numbers, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy()
            for a, b in runs(numbers, asks):
                if numbers[a] != shard:
                    shard, parts, trees = numbers[a], {}, None
                ids = batch.column("id").to_numpy()[a:b]
                for at, points in matrices(batch.column("vector").slice(a, b - a)):
                    length = points.shape[1]
                    if not asks[a]:
                        parts.setdefault(length, []).append((ids[at], points))
                        continue
                    if trees is None:
                        trees = {n: VantageTree(*map(np.concatenate, zip(*p))) for n, p in parts.items()}
                        parts = {}
                    if length in trees:
                        scores, names = trees[length].search(ids[at], points, k, factor)
                        q, place = np.nonzero(scores < np.inf)
                        found = [pa.array(x) for x in (ids[at][q], names[q, place], scores[q, place])]
                        yield pa.RecordBatch.from_arrays(found, ["query_id", "id", "score"])

    together = rows.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks", "id")
    found = map_arrow(together, search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = usable_rows(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest(vectors, vectors.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")
