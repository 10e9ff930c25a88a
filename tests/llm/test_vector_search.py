"""Nearest vectors, held against all distances."""

import numpy as np
import pytest

from rivulet.llm.vector_search import nearest
from rivulet.llm.vectors import usable_rows


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 12))
    x[100:500] = x[7]  # many equal vectors: ties go to the smaller id
    return x


def by_distance(points, q, k):
    distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((np.arange(len(points)), distance)) if i != q][:k]
    return [(i, distance[i]) for i in order]


def search(spark, points, factor, shard_rows):
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("inf")] * 12), (5003, [1.0, 2.0]), (None, [1.0] * 12)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(points)), *odd], "vec_id long, embedding array<double>")
    rows = usable_rows(table, "vec_id", "embedding")
    found = {}
    for r in nearest(rows, rows.where("id % 50 = 0 or id = 5003"), 10, factor, shard_rows).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.id, r.score)
    return found


@pytest.mark.parametrize("shard_rows", [400, 10_000])
def test_factor_one_is_exact(spark, points, shard_rows):
    found = search(spark, points, 1.0, shard_rows)
    assert set(found) == set(range(0, len(points), 50))
    for q, ranks in found.items():
        want = by_distance(points, q, 10)
        assert [ranks[i + 1][0] for i in range(10)] == [i for i, _ in want]
        assert np.allclose([ranks[i + 1][1] for i in range(10)], [d for _, d in want], rtol=0, atol=1e-12)


def test_larger_factor_keeps_recall(spark, points):
    found = search(spark, points, 3.0, 10_000)
    hits = [len({i for i, _ in ranks.values()} & {i for i, _ in by_distance(points, q, 10)}) for q, ranks in found.items()]
    assert np.mean(hits) / 10 >= 0.9


def test_fewer_rows_than_wanted(spark):
    rows = spark.createDataFrame([(1, [1.0]), (2, [3.0]), (2, [4.0])], "id long, vector array<double>")
    got = [tuple(r) for r in nearest(rows, rows).collect()]
    assert sorted(got) == [(1, 1, 2, 2.0), (1, 2, 2, 3.0), (2, 1, 1, 2.0)]
    assert nearest(rows.limit(0), rows.limit(0)).count() == 0
