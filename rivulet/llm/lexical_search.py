"""Ranked lexical search of a set of queries over all documents.

Documents are cut into words once; of their words only those that occur in a
query are kept, as postings (document, term, occurrences). Each task then scores
its documents term at a time: a query's terms are taken from the rarest to the
most frequent, and every document met gets an accumulator. Once the terms that
remain could not lift a new document to the partial score of the k-th best, no
accumulators are added, and the existing ones are still updated exactly. So the
result is that of scoring every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.support import map_arrow, one_list, saved, slices
from rivulet.llm.words import separators, split_words
from rivulet.sources.tables import read_table

#: Queries that are searched together; more are searched in several passes.
MOST_QUERIES = 10_000
#: Postings that a task scores together.
SHARD_POSTINGS = 2_000_000
#: Everything in ASCII but letters and digits stands between terms.
TERMS = separators(bytes(b for b in range(128) if not chr(b).isalnum()))

_POSTINGS = "doc_ids array<long>, lengths array<int>, doc array<int>, term array<int>, tf array<int>, found array<struct<term int, df long>>"


def _query_terms(texts: list[list[str | None]]) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct terms of all queries, and which of them each query has."""
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words, text_of, _ = split_words(pa.array([t for ts in texts for t in ts], pa.string()), TERMS)
    codes, owner = words.indices.to_numpy(), rows[text_of]
    return words.dictionary, [np.unique(codes[owner == i]) for i in range(len(texts))]


def _index(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array) -> Iterator[pa.RecordBatch]:
    """Postings of each slice of documents, and in how many documents each term was found."""
    for batch in slices(batches):
        words, rows, _ = split_words(batch.column("text"), TERMS)
        lengths = np.bincount(rows, minlength=batch.num_rows)
        known = pc.index_in(words.dictionary, value_set=vocabulary).fill_null(-1).to_numpy()
        terms = known[words.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
        held = terms >= 0
        pairs, tf = np.unique(rows[held] * np.int64(len(vocabulary)) + terms[held], return_counts=True)
        doc, term = np.divmod(pairs, max(1, len(vocabulary)))
        found, df = np.unique(term, return_counts=True)
        # Documents without an id count in the statistics but can't be returned.
        named = np.asarray(batch.column("doc_id").is_valid())[doc]
        columns = {
            "doc_ids": batch.column("doc_id").cast(pa.int64()),
            "lengths": lengths.astype(np.int32),
            "doc": doc[named].astype(np.int32),
            "term": term[named].astype(np.int32),
            "tf": tf[named].astype(np.int32),
            "found": pa.StructArray.from_arrays([pa.array(found.astype(np.int32)), pa.array(df)], ["term", "df"]),
        }
        yield pa.RecordBatch.from_pydict({name: one_list(values) for name, values in columns.items()})


def best_of_shard(terms: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, reached: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of a shard that may be among the ``k`` best.

    ``terms`` are postings (documents, contributions), the rarest term first;
    ``reached`` is a score that ``k`` documents elsewhere are known to have."""
    bounds = [int(c.max()) if len(c) else 0 for _, c in terms]
    left = sum(bounds)
    score = np.zeros(n_docs, np.int64)
    held = np.zeros(0, np.int64)
    creating = True
    for (doc, adds), bound in zip(terms, bounds):
        if creating:
            if len(held) >= k:
                reached = max(reached, int(np.partition(score[held], -k)[-k]))
            # An equal score can still win by its smaller id.
            creating = left >= reached
        if not creating:
            had = score[doc] > 0
            doc, adds = doc[had], adds[had]
        score[doc] += adds
        if creating:
            held = np.flatnonzero(score)
        left -= bound
    held = held[score[held] >= max(1, reached)]
    return held, score[held]


def _search(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task for each query."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    rarest_first = [q[np.argsort(-weights[q], kind="stable")] for q in queries]

    def score(shard: list[tuple[np.ndarray, ...]]) -> None:
        sizes = np.cumsum([0, *(len(s[0]) for s in shard)])
        doc_ids, lengths = np.concatenate([s[0] for s in shard]), np.concatenate([s[1] for s in shard]).astype(np.int64)
        doc = np.concatenate([s[2] + start for s, start in zip(shard, sizes)])
        term, tf = np.concatenate([s[3] for s in shard]), np.concatenate([s[4] for s in shard]).astype(np.int64)
        order = np.argsort(term, kind="stable")
        doc, term, tf = doc[order], term[order], tf[order]
        m = 10 + 90 * lengths * n_docs // n_terms
        adds = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
        edges = np.searchsorted(term, np.arange(len(weights) + 1))
        for i, query in enumerate(rarest_first):
            ids, scores = best[i]
            reached = int(scores[-1]) if len(ids) == k else 0
            at, new = best_of_shard([(doc[edges[t] : edges[t + 1]], adds[edges[t] : edges[t + 1]]) for t in query], len(doc_ids), k, reached)
            ids, scores = np.concatenate([ids, doc_ids[at]]), np.concatenate([scores, new])
            top = np.lexsort((ids, -scores))[:k]
            best[i] = ids[top], scores[top]

    shard, size = [], 0
    for batch in batches:
        for row in range(batch.num_rows):
            ids, *arrays = (batch.column(c)[row].values for c in ("doc_ids", "lengths", "doc", "term", "tf"))
            shard.append((ids.fill_null(0).to_numpy(), *(a.to_numpy() for a in arrays)))
            size += len(shard[-1][2])
            if size >= SHARD_POSTINGS:
                score(shard)
                shard, size = [], 0
    if shard:
        score(shard)
    item = np.repeat(np.arange(len(best), dtype=np.int32), [len(ids) for ids, _ in best])
    ids, scores = (np.concatenate([b[i] for b in best]) for i in (0, 1))
    yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])


def _search_block(docs: DataFrame, items: list, schema, k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary, queries = _query_terms([r["texts"] for r in items])
    index = saved(map_arrow(docs.select("doc_id", "text"), lambda b: _index(b, vocabulary), _POSTINGS), "postings")
    lengths = index.select(F.explode("lengths").alias("n"))
    n_docs, n_terms = lengths.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select(F.inline("found")).groupBy("term").agg(F.sum("df")).collect():  # one row per query term
        df[term] = n
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    found = map_arrow(index, lambda b: _search(b, queries, weights, n_docs, max(1, n_terms), k), "item int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], schema)
    best = found.withColumn("rank", place).where(F.col("rank") <= k)
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of ``docs`` (``doc_id``, ``text``) for each
    row of ``queries`` (``item_id``, ``text``): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII. A
    score adds up rare terms more than frequent ones and discounts long documents;
    all of it is integer arithmetic but a term's weight. Equal scores are ranked by
    ``doc_id``. Documents that share no term with a query are not returned, nor are
    documents without an id, though their words count in the statistics. Texts of
    queries with the same ``item_id`` are taken together; null texts have no terms.

    Queries are collected and searched in blocks of about ``MOST_QUERIES``."""
    spark = docs.sparkSession
    items = queries.groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    blocks = max(1, -(-items.count() // MOST_QUERIES))
    schema = f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}"
    found = spark.createDataFrame([], f"{schema}, rank int, doc_id long, score long").drop("item")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if part:
            found = found.union(_search_block(docs, part, schema, k))
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest in wording to each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
