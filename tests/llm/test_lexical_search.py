"""Ranked search, held against scoring every document."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from rivulet.llm.lexical_search import best_of_shard, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, score string, `rank` int"


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def every_score(docs, items, k=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(1, n_terms)
            score = 0
            for t in set(terms(text)) & c.keys():
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += w * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return out


def found(docs, items, **kwargs):
    rows = [tuple(r) for r in search(docs, items, **kwargs).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_scoring_every_document(spark, data_root, folder):
    docs, items = (spark.read.parquet(os.path.join(data_root, folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    want = every_score([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.collect()])
    assert found(docs, items) == want


def test_odd_rows(spark):
    # Made-up rows: ties, a repeated row, no id, no text, no terms and a long text.
    rows = [(7, "Plum tree"), (3, "plum TREE"), (3, "plum TREE"), (None, "plum"), (4, None), (5, ""), (6, "?!"), (8, "é-plum " * 50_000), (9, "oak")]
    rows += [(100 + i, "stone") for i in range(5)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], DOCS)
    items = [(1, "plum, tree"), (2, None), (3, ""), (4, "absent"), (5, "É é plum_oak"), (None, "stone")]
    got = found(docs, spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert {r for r in got if r[0] != 1} == {r for r in every_score(rows, items, 3) if r[0] != 1}
    assert [r[2] for r in sorted(r for r in got if r[0] == 1)] == [3, 3, 7]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert found(docs, items) == found(docs, some) == set()
    assert found(spark.createDataFrame([(1, "a", "", 0)], DOCS), items) == set()


def test_stops_adding_documents_without_losing_one():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n, k = int(rng.integers(1, 60)), int(rng.integers(1, 6))
        postings = []
        for size in np.sort(rng.integers(0, n + 1, 6)):
            doc = np.sort(rng.choice(n, size, replace=False))
            postings.append((doc, rng.integers(0, 2 + 200 // (1 + size), size)))
        total = np.zeros(n, np.int64)
        for doc, adds in postings:
            total[doc] += adds
        at, scores = best_of_shard(postings, n, k)
        assert (total[at] == scores).all()
        best = [i for i in np.lexsort((np.arange(n), -total))[:k] if total[i] > 0]
        assert set(best) <= set(at.tolist())
