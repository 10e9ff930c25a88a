"""Source mixing: targets, positions along the schedule, and odd tables."""

import pytest
from pyspark.sql import functions as F

from rivulet.llm.mixing import cyclic_schedule, mix, training_order, word_count


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(["w"] * (i % 9)), ["b", "a", None, "é"][i % 4] if i % 3 else "b", i) for i in range(4000)]
    return spark.createDataFrame([*rows, (None, None, "a", 1), (5, "w w", "b", 1), (5, "w w", "b", 1)], "doc_id long, text string, source string, size long")


def test_words(spark):
    texts = [(None,), ("",), (" \t\n",), ("a b\x0bc",), ("a b\x1cc",)]
    got = spark.createDataFrame(texts, "text string").select(word_count(F.col("text"))).collect()
    assert [r[0] for r in got] == [0, 0, 0, 3, 1]


def shared_targets(sizes, weights, total, most=2.0):
    """Share by weight; what is above a limit is shared again among the others."""
    full = set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        unit = rest / sum(weights[s] for s in sizes if s not in full)
        above = {s for s in sizes if s not in full and unit * weights[s] > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in full else unit * weights[s] for s in sizes}
        full |= above


def test_sources_come_near_their_targets(docs):
    found = mix(docs, word_count(F.col("text")), cyclic_schedule(docs)).select("row.source", "size", "source_size", "target", F.size("due").alias("times"))
    rows = found.collect()
    assert len(rows) == docs.count()
    sizes = {r.source: r.source_size for r in rows}
    want = shared_targets(sizes, {"a": 5.0, "b": 2.0, "é": 1.0, None: 5.0}, 1.5 * sum(sizes.values()))
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == sizes[source]
        assert own[0].target == pytest.approx(want[source])
        assert abs(sum(r.size * r.times for r in own) - want[source]) <= 8
        assert max(r.times for r in own) <= 2
    again = mix(docs.repartition(5), word_count(F.col("text")), cyclic_schedule(docs))
    assert sorted(map(str, again.select("row", "due").collect())) == sorted(map(str, mix(docs, word_count(F.col("text")), cyclic_schedule(docs)).select("row", "due").collect()))


def test_a_source_that_fades_out_comes_early(spark, docs):
    schedule = spark.createDataFrame([("a", 0.0, 1.0), ("a", 0.5, 0.0), ("a", 1.0, 0.0), ("b", 0.0, 0.0), ("b", 1.0, 1.0), ("a", 2.0, 9.0), ("a", 0.1, None)], "source string, progress double, weight double")
    found = mix(docs.where("source in ('a', 'b')"), word_count(F.col("text")), schedule, share=0.5)
    moments = found.select("row.source", F.explode("due").alias("due"))
    a = sorted(r.due for r in moments.collect() if r.source == "a")
    b = sorted(r.due for r in moments.collect() if r.source == "b")
    assert max(a) <= 0.5
    # Half of the demand of a weight that falls to zero at 0.5 is met at 0.5 * (1 - sqrt(1/2)).
    assert a[len(a) // 2] == pytest.approx(0.146, abs=0.02)
    assert b[len(b) // 2] == pytest.approx(0.707, abs=0.03)


def test_training_order_repeats_rows_with_all_columns(docs):
    ordered = training_order(docs, cyclic_schedule(docs))
    assert ordered.columns == docs.columns
    words = ordered.select(F.sum(word_count(F.col("text")))).first()[0]
    assert words == pytest.approx(1.5 * docs.select(F.sum(word_count(F.col("text")))).first()[0], rel=0.01)
    empty = docs.limit(0)
    assert training_order(empty, cyclic_schedule(empty)).count() == 0


def test_few_long_documents_still_come_near_the_target(spark):
    sizes = [(i, "abc"[i % 3], (i * 7919) % 900 + 1) for i in range(180)]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    found = mix(docs, F.col("size"), cyclic_schedule(docs))
    taken = found.groupBy("target").agg(F.sum(F.size("due") * F.col("size")).alias("taken"))
    # Half a document of average size.
    assert all(r.taken == pytest.approx(r.target, abs=225) for r in taken.collect())
