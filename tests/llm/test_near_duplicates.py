"""Near-duplicate documents and embeddings, and connected components, held
against all pairs of small tables."""

import random

import numpy as np
import pytest
import xxhash

from rivulet.llm.components import connected_components
from rivulet.llm.embedding_dedup import BLOCK_ROWS, buckets, hadamard, near_duplicate_vectors
from rivulet.llm.simhash import crowded, fingerprint, links, near_duplicates, without_near_duplicates
from rivulet.llm.vectors import usable_rows


def reachable(nodes, linked):
    """Smallest node reachable from each node."""
    best = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(best[a], best[b])
            changed |= best[a] != low or best[b] != low
            best[a] = best[b] = low
    return best


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)]
    edges += [(rng.randrange(300, 340), rng.randrange(300, 340)) for _ in range(25)] + [(5, 5), (-3, 7), (7, -3)]
    got = connected_components(spark.createDataFrame([*edges, (None, 4)], "a long, b long"))
    want = reachable({n for e in edges for n in e}, edges)
    assert {r.node: r.component for r in got.collect()} == {n: c for n, c in want.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_fingerprint(text, n=3):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "a b c", "Ä b\x1cc d e f", "x y z " * 50])
def test_fingerprint(text):
    assert fingerprint(text, 3) == slow_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_exactly_the_near_fingerprints(spark, distance):
    rng = random.Random(distance)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    signed = {v: v - 2**64 if v >> 63 else v for v in values}
    near = [(signed[a], signed[b]) for a in values for b in values if a < b and (a ^ b).bit_count() <= distance]
    table = spark.createDataFrame([(v,) for v in signed.values()], "bits long")
    if distance:
        found = [tuple(r) for r in links(crowded(table, distance), distance).collect()]
        assert all(((a ^ b) & 2**64 - 1).bit_count() <= distance for a, b in found)
        assert reachable(signed.values(), found) == reachable(signed.values(), near)
    else:
        assert not near


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text, "a"), (3, text, "b"), (8, text + " end", "c"), (9, "other words here now", None), (3, text, "b")]
    rows += [(11, None, "d"), (12, "", "e"), (None, text, "f"), (None, "alone and without id", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {(r.doc_id, r.bits): r.component_id for r in near_duplicates(docs).collect()}
    assert {k[0]: v for k, v in got.items() if k[0] is not None} == {5: 3, 3: 3, 8: 3, 9: 9, 11: 11, 12: 11}
    stay = without_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert sorted((r.doc_id or -1, r.component_id or "") for r in stay.collect()) == [(-1, "g"), (3, "b"), (9, ""), (11, "d")]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_hadamard_keeps_lengths_and_close_vectors_meet():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 64))
    assert np.allclose(hadamard(hadamard(x)), x)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    noise = rng.normal(size=x.shape)
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    y = 0.93 * x + np.sqrt(1 - 0.93**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    a, b = buckets(x), buckets(y)
    met = (a == b[:, :, :1]).any(axis=(1, 2)) | (b == a[:, :, :1]).any(axis=(1, 2))
    assert met.mean() > 0.95


@pytest.mark.parametrize("block", [BLOCK_ROWS, 7])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("rivulet.llm.embedding_dedup.BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    points = [centres[i % 6] + 0.05 * rng.normal(size=16) for i in range(90)] + [centres[0]] * 5 + [2 * centres[0]]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(points)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [1.0, None], 1), (203, [float("nan")] * 16, 1), (204, centres[0].tolist(), None), (205, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.id: (r.n_links, r.component_id) for r in near_duplicate_vectors(usable_rows(table, "vec_id", "embedding", "label")).collect()}
    unit = np.array([v / np.linalg.norm(v) for v in points])
    near = [(i, j) for i in range(len(rows)) for j in range(i) if i % 2 == j % 2 and unit[i] @ unit[j] >= 0.93]
    group = reachable(range(len(rows)), near)
    want = {i: (sum(i in p for p in near), group[i]) for i in range(len(rows))}
    assert got == want | {205: (0, 205)}
    assert near_duplicate_vectors(usable_rows(table.limit(0), "vec_id", "embedding", "label")).count() == 0
