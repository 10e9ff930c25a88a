"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms; its hash is the
axis it then lies closest to, with the sign. Two such hashes make a bucket, and
several independent tables make it likely that similar vectors meet. Each vector
also looks into the buckets of its second-best axes (multiprobe), so fewer
tables are needed. Vectors that meet are compared exactly.

Equal vectors are compared once for all their copies. A bucket with many
different vectors is cut into blocks, and each pair of blocks is a task of its
own. Links are counted where two vectors first meet, so pairs are never listed;
for the groups each task returns only links that connect what it found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.support import map_arrow, saved
from rivulet.llm.vectors import matrices, runs, usable_rows
from rivulet.sources.tables import read_table

TABLES = 6
#: Different vectors of a bucket that one task compares with each other.
BLOCK_ROWS = 4096
#: Vectors of a bucket up to which all its pairs are listed at once.
SMALL_GROUP = 32


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, -1, 2, step)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2)
        step *= 2
    return x.reshape(n, width) / np.sqrt(width)


def buckets(points: np.ndarray, tables: int = TABLES, seed: int = 3) -> np.ndarray:
    """Bucket numbers (rows x tables x 3): the vector's own, then those with the
    second-best axis in the first and in the second hash."""
    width = 1 << max(1, int(points.shape[1] - 1).bit_length())
    padded = np.zeros((len(points), width))
    padded[:, : points.shape[1]] = points
    rng = np.random.default_rng(seed)
    out = np.empty((len(points), tables, 3), np.int64)
    rows = np.arange(len(points))
    for t in range(tables):
        axes = []
        for _ in (0, 1):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
            two = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            swap = np.abs(turned[rows, two[:, 0]]) < np.abs(turned[rows, two[:, 1]])
            two[swap] = two[swap, ::-1]
            axes.append(2 * two + (turned[rows[:, None], two] < 0))
        (a, b), n = axes, 2 * width
        out[:, t] = np.stack([a[:, 0] * n + b[:, 0], a[:, 1] * n + b[:, 0], a[:, 0] * n + b[:, 1]], axis=1)
    return out


def looks_into(mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Whether ``mine`` look into the own bucket of ``theirs``, per pair and table."""
    return (mine == theirs[..., :1]).any(axis=-1)


def near_pairs(groups: list[tuple[int, int]], points: np.ndarray, home: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows in the same group that are similar enough, the first being
    at home there. Small groups are paired together, large ones by matrix products."""
    small = [(a, b) for a, b in groups if b - a <= SMALL_GROUP]
    if small:
        first, last = np.array(small).T
        size = last - first
        rows = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        begin, size = (np.repeat(x, size)[home[rows]] for x in (first, size))
        rows = rows[home[rows]]
        i = np.repeat(rows, size)
        j = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        for at in range(0, len(i), 1 << 16):
            near = (points[i[at : at + (1 << 16)]] * points[j[at : at + (1 << 16)]]).sum(axis=1) >= least
            yield i[at : at + (1 << 16)][near], j[at : at + (1 << 16)][near]
    for a, b in groups:
        if b - a > SMALL_GROUP:
            hosts = a + np.flatnonzero(home[a:b])
            step = max(1, (1 << 20) // (b - a))
            for at in range(0, len(hosts), step):
                part = hosts[at : at + step]
                i, j = np.nonzero(points[part] @ points[a:b].T >= least - 1e-9)
                i, j = part[i], a + j
                near = (points[i] * points[j]).sum(axis=1) >= least
                yield i[near], j[near]


def link_groups(rows: dict[str, np.ndarray], groups: list[tuple[int, int]], points: np.ndarray, keys: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare the vectors that look into the same bucket of a table, group by group.

    ``home`` marks those whose own bucket it is; two visitors are not compared.
    Where a group holds two blocks, only pairs across them are. A pair counts in
    the first table where it meets and, if it meets there in two buckets, in that
    of the smaller id. Returns each row's counted links (with copies) and the
    smallest row number that these links reach from it."""
    ids, copies, home, block, table = (rows[c] for c in ("id", "copies", "home", "block", "table"))
    across = rows["low"] != rows["high"]
    links, label, found = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    for i, j in near_pairs(groups, points, home, least):
        asked = np.where(home[j], ids[i] < ids[j], ids[i] != ids[j]) & (~across[i] | (block[i] != block[j]))
        i, j = i[asked], j[asked]
        back = looks_into(keys[i], keys[j])
        met = back | looks_into(keys[j], keys[i])
        here = (met.argmax(axis=1) == table[i]) & (home[j] | (ids[i] < ids[j]) | ~back[np.arange(len(i)), table[i]])
        i, j = i[here], j[here]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        found.append((i, j))
    i, j = (np.concatenate(x) for x in zip(*found)) if found else (label[:0], label[:0])
    while True:
        low = np.minimum(label[i], label[j])
        if (label[i] == low).all() and (label[j] == low).all():
            return links, label
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors of the same ``label`` whose cosine is at least ``least``.

    ``vectors`` has ``id``, ``vector``, ``label``, as ``usable_rows`` returns them;
    rows without a label are ignored. Returns ``id``, ``n_links`` (other rows
    linked directly) and ``component_id`` (smallest id reachable) for each row.
    Vectors of different lengths are never linked. Found links are exact; a link
    near the limit may be missed with small probability."""
    rows = vectors.where(F.col("label").isNotNull())
    marked = rows.select("id", "label", "vector")
    distinct = saved(
        marked.groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors"
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, points in matrices(batch.column("vector")):
                points /= np.linalg.norm(points, axis=1, keepdims=True)
                keys = buckets(points)
                given = batch.take(pa.array(at))
                for start in range(0, len(at), 1000):
                    some = given.slice(start, 1000)
                    part = keys[start : start + 1000].reshape(some.num_rows, -1)
                    lists = pa.ListArray.from_arrays(np.arange(0, part.size + 1, part.shape[1], dtype=np.int32), part.ravel())
                    yield pa.RecordBatch.from_arrays([*(some.column(c) for c in ("first_id", "copies", "label", "vector")), lists], ["id", "copies", "label", "vector", "keys"])

    label = vectors.schema["label"].dataType.simpleString()
    kind = vectors.schema["vector"].dataType.simpleString()
    keyed = map_arrow(distinct.select("first_id", "copies", "label", "vector"), place, f"id long, copies long, label {label}, vector {kind}, keys array<long>")
    keyed = saved(keyed, "vector-buckets")
    looked = keyed.select("*", F.posexplode("keys").alias("at", "bucket")).withColumns(
        {"table": (F.col("at") / 3).cast("int"), "home": F.col("at") % 3 == 0, "bucket": F.xxhash64("label", F.size("vector"), "bucket")}
    )
    sizes = looked.groupBy("table", "bucket").agg(F.count("*").alias("size"), F.max("home").alias("hosted"))
    sizes = sizes.where("size > 1 and hosted").select("table", "bucket", F.ceil(F.col("size") / BLOCK_ROWS).cast("int").alias("blocks"))
    met = looked.join(sizes, ["table", "bucket"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("table", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "home", "id", "copies", "vector", "keys")
    group = ["table", "bucket", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            together = pa.Table.from_batches(held).combine_chunks()
            for at, points in matrices(together.column("vector").combine_chunks()):
                part = together.take(pa.array(at)).combine_chunks()
                points /= np.linalg.norm(points, axis=1, keepdims=True)
                keys = part.column("keys").combine_chunks().flatten().to_numpy().reshape(len(points), -1, 3)
                rows = {c: part.column(c).to_numpy() for c in part.column_names if c not in ("vector", "keys")}
                links, label = link_groups(rows, list(runs(*(rows[c] for c in group))), points, keys, least)
                some = np.flatnonzero(links)
                ids = rows["id"]
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[label[some]])], ["id", "links", "linked_to"])

        # Whole groups are put together until there are enough rows.
        held: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(c).to_numpy() for c in group]
            starts = [a for a, _ in runs(*columns) if a or last != tuple(c[0] for c in columns)]
            begin = 0
            for a in starts:
                if size + a - begin >= BLOCK_ROWS:
                    held.append(batch.slice(begin, a - begin))
                    yield from settle(held)
                    held, size, begin = [], 0, a
            held.append(batch.slice(begin))
            size += batch.num_rows - begin
            last = tuple(c[-1] for c in columns)
        if held:
            yield from settle(held)

    ordered = met.repartition(*group).sortWithinPartitions(*group)
    found = saved(map_arrow(ordered, link, "id long, links long, linked_to long"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("linked_to").alias("b")), "vector-groups")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = (
        distinct.join(counts, distinct["first_id"] == counts["id"], "left")
        .drop("id")
        .join(groups, F.col("first_id") == F.col("node"), "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    return marked.join(result, ["label", "vector"]).select("id", "n_links", "component_id")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links of every embedding with others of its label; vectors
    that can't be compared are listed without links."""
    table = read_table(spark, data_dir, "embeddings")
    found = near_duplicate_vectors(usable_rows(table, "vec_id", "embedding", "label")).dropDuplicates(["id"])
    every = table.select(F.col("vec_id").cast("long").alias("vec_id")).join(found, F.col("vec_id") == F.col("id"), "left")
    component = F.coalesce("component_id", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
