"""Near-duplicate documents by SimHash fingerprints, linked by ball hashing.

A fingerprint has 64 bits; a bit is set when it is set in over half of the
hashes of the document's word shingles. Two fingerprints that differ in at most
d bits meet in the middle: each emits every variant within half that distance,
and equal variants are brought together by a shuffle.

* Variants within ``d // 2`` bits are emitted by all. Two fingerprints that share
  such a variant differ in at most ``d`` bits.
* An odd distance leaves one bit over. Fingerprints that far apart differ in
  parity, so only those with an odd number of set bits go one bit further. Of
  three bits two always lie in the same half of the fingerprint, which halves
  the variants of two flips.

Members of a variant are linked to its smallest close member, never to each
other, so a crowded variant gives as many links as it has members and no link
between different fingerprints is lost. Before that, fingerprints without any
possible neighbour are set aside: of eight bytes, ``8 - d`` must agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.support import map_arrow, saved, slices, unused
from rivulet.sources.tables import read_table

SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the words between ASCII white space, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = starts[min(shingle_words, len(words)) :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends)], "<u8")
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits += part.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def row_mark(docs: DataFrame) -> Column:
    """Tells rows apart by id and text, so that rows without an id can be found again."""
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``mark`` and ``bits`` (the fingerprint as a signed long) of each row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("mark"), pa.array(bits.view(np.int64))], ["doc_id", "mark", "bits"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), row_mark(docs).alias("mark"), "text")
    return map_arrow(rows, compute, "doc_id long, mark long, bits long")


def _signed(masks: list[int]) -> list[int]:
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _flips(n: int, halves: bool = False) -> list[int]:
    """Masks of ``n`` bits; with ``halves``, those within one half of the fingerprint."""
    return [sum(1 << b for b in c) for c in combinations(range(64), n) if not halves or c[0] // 32 == c[-1] // 32]


def crowded(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Fingerprints that agree with another one in all but ``max_distance`` bytes."""
    masks = [sum(0xFF << 8 * b for b in c) for c in combinations(range(8), 8 - max_distance)]
    keys = distinct.select("bits", F.explode(F.transform(F.lit(_signed(masks)), lambda m: F.col("bits").bitwiseAND(m))).alias("key"))
    same = Window.partitionBy("key")
    return keys.select("bits", (F.min("bits").over(same) != F.max("bits").over(same)).alias("met")).where("met").select("bits").distinct()


def links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_distance``
    bits apart; each link itself holds that distance."""
    half, odd = divmod(max_distance, 2)
    close = [m for n in range(half + 1) for m in _flips(n)]
    far = _flips(half + 1, halves=half > 0) if odd else []
    reach = F.when(F.bit_count("bits") % 2 == 1, F.lit(_signed(close + far))).otherwise(F.lit(_signed(close)))
    variants = distinct.select("bits", F.posexplode(reach).alias("at", "flip")).select(
        "bits", (F.col("at") < len(close)).alias("close"), F.col("bits").bitwiseXOR(F.col("flip")).alias("variant")
    )
    centre = F.min(F.when(F.col("close"), F.col("bits"))).over(Window.partitionBy("variant"))
    met = variants.select(F.col("bits").alias("b"), centre.alias("a")).where("a <> b").distinct()
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Near-duplicate groups: ``doc_id``, ``bits`` (the fingerprint),
    ``component_id``, ``mark`` and ``first`` per row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``max_distance``
    (0 to 3) bits; ``component_id`` is the smallest ``doc_id`` reachable. A text
    with fewer words than a shingle is one shingle; null, empty and blank texts
    have fingerprint zero and are linked like any other. Rows that repeat a
    ``doc_id`` each give a row. A group has a null ``component_id`` only if none
    of its rows has an id. ``first`` is true for the row that represents its group
    (and for exact repeats of that row); ``mark`` is its ``row_mark``."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3")
    marked = saved(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark"))
    distinct = marked.groupBy("bits").agg(first.alias("first"))
    if max_distance:
        found = links(crowded(distinct.select("bits"), max_distance), max_distance)
        groups = connected_components(found, "near-duplicates").withColumnRenamed("node", "bits")
        distinct = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
        distinct = distinct.drop("first").join(distinct.groupBy("component").agg(F.min("first").alias("first")), "component")
    joined = marked.join(distinct.select("bits", "first"), "bits")
    is_first = F.col("mark") == F.col("first.mark")
    return joined.select("doc_id", "bits", F.col("first.doc_id").alias("component_id"), "mark", is_first.alias("first"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` that stay: of each near-duplicate group one with the
    smallest ``doc_id``. All columns stay as they are; rows without an id stay if
    nothing is like them."""
    stay = near_duplicates(docs, shingle_words, max_distance).where("first").select("mark").distinct()
    mark = unused("row_mark", docs)
    kept = docs.withColumn(mark, row_mark(docs)).join(stay.withColumnRenamed("mark", mark), mark, "left_semi")
    return kept.dropDuplicates([mark]).select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, three-word
    shingles and at most three differing bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
