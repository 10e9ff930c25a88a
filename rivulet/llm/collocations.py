"""Phrases whose words occur together far more often than by chance.

Phrases are counted by length. Every frequent phrase gets a number, and the texts
are rewritten with them: each position holds the number of the phrase that begins
there. A phrase one word longer is then a pair of neighbouring numbers, packed into
64 bits. Phrases that hold a rare one are rare themselves, so nothing frequent is
lost, and what is left to count shrinks with every length.

Pairs are counted in quotient filters. An invertible permutation spreads the packed
pairs; its upper bits (the quotient) say in which block of the filter a pair
belongs, its other bits (the remainder) are kept in full and in order, with a
count. So a filter is compact and still exact: each entry can be turned back into
its pair. Filters of all parts of the corpus are merged block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.support import map_arrow, one_list, saved, slices
from rivulet.llm.words import separators, split_words
from rivulet.sources.tables import read_table

LONGEST = 5
#: Words of the corpus for each block of a filter. It bounds what one task merges at a time.
BLOCK_WORDS = 2_000_000
#: Groups in which words are numbered.
WORD_GROUPS = 4096
WORDS = separators(b" \t", b".,;:!?\n\x0b\x0c\r")
_ODD, _SHIFT = 0x9E3779B97F4A7C15, np.uint64(32)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: all first bytes, all second ones, and so on,
    as most numbers leave their upper bytes empty."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: pa.Scalar, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data.as_buffer()), np.uint8)
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(planes.reshape(width, len(planes) // width).T).view(dtype).ravel()


def permuted(pairs: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; ``restored`` takes them back."""
    x = pairs ^ (pairs >> _SHIFT)
    x = x * np.uint64(_ODD)
    return x ^ (x >> _SHIFT)


def restored(spread: np.ndarray) -> np.ndarray:
    x = spread ^ (spread >> _SHIFT)
    x = x * np.uint64(pow(_ODD, -1, 2**64))
    return x ^ (x >> _SHIFT)


def filter_blocks(pairs: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A quotient filter of ``pairs``: for each quotient of ``bits`` bits that
    occurs, the remainders in order and their counts."""
    entries, counts = np.unique(permuted(pairs), return_counts=True)
    quotients = (entries >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(entries), np.int64)
    starts = np.flatnonzero(np.append(True, quotients[1:] != quotients[:-1])) if len(entries) else np.zeros(0, np.int64)
    remainders = entries & np.uint64(2 ** (64 - bits) - 1)
    for a, b in zip(starts, [*starts[1:], len(entries)]):
        yield int(quotients[a]), remainders[a:b], counts[a:b]


def merged_block(remainders: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One block of several filters as one: remainders in order and added counts."""
    together = np.concatenate(remainders)
    order = np.argsort(together, kind="stable")  # merges runs that are sorted already
    together = together[order]
    starts = np.flatnonzero(np.append(True, together[1:] != together[:-1]))
    return together[starts], np.add.reduceat(np.concatenate(counts)[order], starts)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each language of a slice of documents: its distinct words with
    their counts, and its text as numbers of these words, 0 where a piece ends."""
    rng = np.random.default_rng()
    for batch in slices(batches):
        for lang in batch.column("lang").unique():
            words, rows, breaks = split_words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"), WORDS)
            if not len(words):
                continue
            # The most frequent words get the smallest numbers, which pack best.
            counts = np.bincount(words.indices.to_numpy())
            order = np.argsort(-counts, kind="stable")
            codes = np.argsort(order)[words.indices.to_numpy()]
            ends = np.append(False, (rows[1:] != rows[:-1]) | (breaks[1:] != breaks[:-1]))
            text = np.zeros(len(codes) + np.count_nonzero(ends), np.uint32)
            text[np.arange(len(codes)) + np.cumsum(ends)] = codes + 1
            columns = {
                "slice": pa.array(rng.integers(0, 2**63, 1)),
                "lang": pa.array([lang.as_py()]),
                "words": one_list(words.dictionary.take(pa.array(order)).cast(pa.string())),
                "counts": one_list(counts[order].astype(np.int64)),
                "text": pa.array([packed(text)], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _joined(column: pa.Array, dtype: type) -> np.ndarray:
    """Numbers that stand in rows, one each or packed."""
    if pa.types.is_binary(column.type):
        return np.concatenate([unpacked(row, dtype) for row in column])
    return column.to_numpy().astype(dtype)


def _renamed(batches: Iterator[pa.RecordBatch], pairs: bool) -> Iterator[pa.RecordBatch]:
    """Put numbers of frequent phrases in place of what stood at each position:
    a word's number, or a pair of phrase numbers. All others become 0."""
    for batch in batches:
        for row in range(batch.num_rows):
            text = unpacked(batch.column("text")[row], np.uint32)
            names = batch.column("names")[row].values
            old, new = _joined(names.field("old"), np.uint64), _joined(names.field("new"), np.uint32)
            order = np.argsort(old)
            old, new = old[order], new[order]
            here = _pairs(text) if pairs else text.astype(np.uint64)
            at = np.minimum(np.searchsorted(old, here), len(old) - 1)
            text = np.where(old[at] == here, new[at], np.uint32(0))
            text = text[(text != 0) | np.append(True, text[:-1] != 0)]  # one gap is as good as many
            yield pa.RecordBatch.from_arrays(
                [batch.column("slice").slice(row, 1), batch.column("lang").slice(row, 1), pa.array([packed(text)], pa.binary())], ["slice", "lang", "text"]
            )


def _pairs(text: np.ndarray) -> np.ndarray:
    """Neighbouring numbers in one; 0 if either is 0."""
    left, right = text[:-1].astype(np.uint64), text[1:].astype(np.uint64)
    return np.where((left != 0) & (right != 0), left << _SHIFT | right, np.uint64(0))


def _filters(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            pairs = _pairs(unpacked(batch.column("text")[row], np.uint32))
            blocks = list(filter_blocks(pairs[pairs != 0], bits))
            if blocks:
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([batch.column("lang")[row].as_py()] * len(blocks)),
                        "block": pa.array([q for q, _, _ in blocks], pa.int64()),
                        "slice": pa.array([batch.column("slice")[row].as_py()] * len(blocks)),
                        "remainders": pa.array([packed(np.diff(r, prepend=np.uint64(0))) for _, r, _ in blocks], pa.binary()),
                        "counts": pa.array([packed(c.astype(np.uint32)) for _, _, c in blocks], pa.binary()),
                    }
                )


_MERGED = "lang string, slice long, old binary, new binary, counts binary"


def _merge(batches: Iterator[pa.RecordBatch], bits: int, least: int) -> Iterator[pa.RecordBatch]:
    """Merge sorted blocks, number the pairs that occur ``least`` times, and tell
    each slice the numbers of those it has. Rows without a slice hold the counts."""
    rows: list[tuple] = []

    def settle() -> Iterator[pa.RecordBatch]:
        lang, block = rows[0][:2]
        found, counts = merged_block([r[3] for r in rows], [r[4].astype(np.int64) for r in rows])
        found, counts = found[counts >= least], counts[counts >= least]
        if not len(found):
            return
        if (len(found) << bits) + block >= 2**32:
            raise OverflowError("more frequent phrases of one length than 32-bit numbers")
        new = ((np.arange(1, len(found) + 1) << bits) + block).astype(np.uint32)
        old = restored(found | np.uint64(block << (64 - bits)))
        out = [(lang, None, old, new, packed(counts))]
        for _, _, which, remainders, _ in rows:
            held = np.isin(found, remainders, assume_unique=True)
            if held.any():
                out.append((lang, which, old[held], new[held], None))
        names, of_slices, olds, news, totals = zip(*out)
        columns = {
            "lang": pa.array(names, pa.string()),
            "slice": pa.array(of_slices, pa.int64()),
            "old": pa.array(map(packed, olds), pa.binary()),
            "new": pa.array(map(packed, news), pa.binary()),
            "counts": pa.array(totals, pa.binary()),
        }
        yield pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        for i, (lang, block, which) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("lang", "block", "slice")))):
            if rows and (lang, block) != rows[0][:2]:
                yield from settle()
                rows = []
            rows.append((lang, block, which, np.cumsum(unpacked(batch.column("remainders")[i], np.uint64)), unpacked(batch.column("counts")[i], np.uint32)))
    if rows:
        yield from settle()


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            old = unpacked(batch.column("old")[row], np.uint64)
            columns = {
                "lang": pa.array([batch.column("lang")[row].as_py()] * len(old)),
                "id": pa.array(unpacked(batch.column("new")[row], np.uint32).astype(np.int64)),
                "left": pa.array((old >> _SHIFT).astype(np.int64)),
                "right": pa.array((old & np.uint64(2**32 - 1)).astype(np.int64)),
                "f": pa.array(unpacked(batch.column("counts")[row], np.int64)),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _number_words(parts: DataFrame, least: int) -> DataFrame:
    """Words that occur ``least`` times, once for each slice that has them: slice,
    lang, word, ``old`` (their number there), ``id`` and ``f``."""
    words = parts.select("slice", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("old", "w")).select("slice", "lang", "old", "w.words", "w.counts")
    words = words.withColumn("group", F.pmod(F.xxhash64("lang", "words"), F.lit(WORD_GROUPS))).repartition("group")
    frequent = words.withColumn("f", F.sum("counts").over(Window.partitionBy("group", "lang", "words"))).where(F.col("f") >= least)
    nth = F.dense_rank().over(Window.partitionBy("group").orderBy("lang", "words"))
    return frequent.select("slice", "lang", F.col("words").alias("word"), (F.col("old") + 1).cast("long").alias("old"), (nth * WORD_GROUPS + F.col("group")).alias("id"), "f")


def count_phrases(docs: DataFrame, least: int = 100) -> tuple[DataFrame, list[DataFrame]]:
    """All phrases of up to ``LONGEST`` words that occur ``least`` times in texts of one ``lang``.

    Returns the number of words of each language (``lang``, ``n``) and a table for
    each length: lang, id, phrase, ``f`` (how often it occurs), ``firsts`` and
    ``lasts`` (how often its first, or last, 1, 2, ... words do), and ``left`` and
    ``right`` (the ids of the phrase without its last, or first, word)."""
    text = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parts = saved(map_arrow(text, _split, "slice long, lang string, words array<string>, counts array<long>, text binary"), "words")
    n_words = parts.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
    bits = max(0, int((n_words.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS).bit_length())

    words = saved(_number_words(parts, least), "numbered-words")
    phrases = [words.select("lang", "id", F.col("word").alias("phrase"), "f", F.array("f").alias("firsts"), F.array("f").alias("lasts"), F.col("word").alias("last_word")).distinct()]
    names = words.groupBy("slice").agg(F.collect_list(F.struct("old", F.col("id").alias("new"))).alias("names"))
    for length in range(2, LONGEST + 1):
        text = (parts if length == 2 else text).select("slice", "lang", "text").join(names, "slice")
        text = saved(map_arrow(text, lambda b, pairs=length > 2: _renamed(b, pairs), "slice long, lang string, text binary"), f"phrases-{length - 1}")
        blocks = map_arrow(text, lambda b: _filters(b, bits), "lang string, block long, slice long, remainders binary, counts binary")
        blocks = blocks.repartition("lang", "block").sortWithinPartitions("lang", "block")
        merged = saved(map_arrow(blocks, lambda b: _merge(b, bits, least), _MERGED), f"phrase-counts-{length}")
        names = merged.where("slice is not null").groupBy("slice").agg(F.collect_list(F.struct("old", "new")).alias("names"))
        pairs = map_arrow(merged.where("slice is null"), _phrase_rows, "lang string, id long, left long, right long, f long")
        phrases.append(saved(_spelled(pairs, phrases[-1]), f"phrases-of-{length}"))
    return n_words, phrases


def _spelled(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases as pairs of the ``shorter`` ones that overlap in them."""
    left = shorter.select("lang", F.col("id").alias("left"), F.col("phrase").alias("begin"), F.col("firsts").alias("before"))
    right = shorter.select("lang", F.col("id").alias("right"), "last_word", F.col("lasts").alias("after"))
    return pairs.join(left, ["lang", "left"]).join(right, ["lang", "right"]).select(
        "lang", "id", F.concat_ws(" ", "begin", "last_word").alias("phrase"), "f",
        F.array_append("before", F.col("f")).alias("firsts"), F.array_append("after", F.col("f")).alias("lasts"), "last_word", "left", "right",
    )


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language in ``docs`` (``lang``, ``text``).

    Candidates have 2 to ``LONGEST`` words and occur ``least`` times. Cut in two, a
    phrase scores how much more often it occurs than its parts would meet by chance
    (times 1000, rounded down); its lowest-scoring cut counts, of equal ones the
    first. A phrase inside a longer candidate that is as frequent says nothing new
    and is left out. Returns lang, rank, phrase, ``a`` (occurrences of the phrase),
    ``l`` and ``r`` (of the two parts), ``n`` (all words of the language) and score.

    Words are lower-cased (A-Z), split at spaces and tabs, and a phrase never
    crosses a line or one of ``.,;:!?``. A null ``lang`` counts as ``und``. Repeated
    rows count each time. Null and empty texts, and an empty table, give nothing.
    At most 2**32 phrases of one length can be frequent; more raise an error."""
    n_words, by_length = count_phrases(docs, least)
    candidates = []
    for shorter, longer in zip(by_length[1:], [*by_length[2:], None]):
        if longer is not None:
            parts = longer.select("lang", "f", F.explode(F.array("left", "right")).alias("id"))
            shorter = shorter.join(parts, ["lang", "id", "f"], "left_anti")
        candidates.append(shorter.select("lang", "phrase", "f", "firsts", "lasts"))
    rows = candidates[0]
    for more in candidates[1:]:
        rows = rows.union(more)
    rows = rows.join(n_words, "lang")

    def cut(k: Column) -> Column:
        left, right = F.get("firsts", k - 1), F.get("lasts", F.size("lasts") - k - 1)
        f, n, first, rest = (c.cast("decimal(19,0)") for c in (F.col("f"), F.col("n"), left, right))
        score = F.call_function("div", f * F.lit(1000) * n, first * rest)
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    rows = rows.withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), F.size("firsts") - 1), cut)))
    rows = rows.select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    # First the best of each share of a language, so that no task sorts a whole one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))
    rows = rows.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= most)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return rows.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the ``documents`` table."""
    return collocations(read_table(spark, data_dir, "documents"))
