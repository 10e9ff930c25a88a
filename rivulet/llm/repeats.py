"""Removal of long strings that occur more than once in a corpus.

A string is a number of bytes, or of words, given by a ``Unit``. Every string of
its length is represented by an anchor: among the strings of ``core`` symbols
inside it, the one with the smallest hash. Equal strings have equal anchors, so
anchors bring possible repeats together in one shuffle of small rows. An anchor
with the ``flank`` symbols on either side is its context.

* A context that occurs twice is repeated as a whole.
* Other contexts that share an anchor differ somewhere in their flanks: the ends
  of repeated passages. Their strings are told apart by reach, the symbols before
  the core. All strings of a context whose reach lies in one range make up a
  window, and share its middle. Only windows with equal middles can share strings,
  and equal windows are counted first, so each goes on once with its number.
* A window becomes a short text in which the middle is one symbol. On the
  Burrows-Wheeler transform of these texts, intervals of suffixes with a common
  prefix are extended backwards, breadth first, so that common prefix lengths appear
  in increasing order; at a string's length the suffixes still together are repeats.

However many documents hold a passage and go on differently after it, few windows
meet: a range is about as wide as the middle reaches beyond the passage, so what
varies inside the windows is as long as what already tells their groups apart.

Anchors, contexts and words are 64-bit hashes; nothing is sampled. Contexts that
repeat within a slice of documents are settled there, so however many copies a
text has, its anchors get one row a slice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from rivulet.llm.support import map_arrow, saved, slices, with_columns
from rivulet.llm.words import separators, split_words
from rivulet.sources.tables import read_table


@dataclass(frozen=True)
class Unit:
    """How long a repeated string must be, in bytes or in words."""

    length: int
    core: int
    words: bool = False

    @property
    def flank(self) -> int:
        return self.length - self.core

    @property
    def width(self) -> int:
        """Bytes of one symbol: a byte, or the hash of a word."""
        return 8 if self.words else 1


BYTES = Unit(400, 336)
#: Passages of over 50 words. Words are runs of other characters than spaces; A-Z count as a-z.
WORDS = Unit(51, 35, words=True)
SPACES = separators(b" \t\n\x0b\x0c\r")
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Symbols of a text that are hashed at once.
PIECE = 1 << 19
#: Symbols of windows that are sorted together.
SHARD_SYMBOLS = 1_000_000
_BROKEN = "^[\\x80-\\xBF]+|[\\xC2-\\xF4]$|[\\xE0-\\xF4][\\x80-\\xBF]$|[\\xF0-\\xF4][\\x80-\\xBF]{2}$"


def reach_ranges(flank: int) -> list[tuple[int, int]]:
    """Ranges that cover 0 to ``flank``, each about as wide as it is far from the nearer end."""

    def up_to(last: int) -> list[tuple[int, int]]:
        found, low = [], 0
        while low <= last:
            high = 2 * low if last - 2 * low > low else last
            found.append((low, high if low else 0))
            low = found[-1][1] + 1
        return found

    return up_to((flank - 1) // 2) + [(flank - b, flank - a) for a, b in reversed(up_to(flank // 2))]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and powers of an odd base and of its inverse modulo 2**64."""
    base, n = 0x9E3779B97F4A7C15, PIECE + 2 * BYTES.length + 2
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    values = np.random.default_rng(1).integers(1, 2**63, 256).astype(np.uint64)
    return values, np.multiply.accumulate(up), np.multiply.accumulate(down)


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def symbols(texts: pa.Array, unit: Unit) -> list[np.ndarray]:
    """The bytes of each text, or the hashes of its words."""
    if not unit.words:
        return [np.frombuffer(t or b"", np.uint8) for t in texts.cast(pa.binary()).to_pylist()]
    words, rows, _ = split_words(texts, SPACES)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
    hashed = hashes[words.indices.to_numpy()] if len(words) else hashes
    edges = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [hashed[a:b] for a, b in zip(edges, edges[1:])]


def anchors(text: np.ndarray, unit: Unit = BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, anchor hashes and context hashes of a text given as symbols;
    none if it is shorter than the unit."""
    length, core, flank = unit.length, unit.core, unit.flank
    found = []
    for start in range(0, max(1, len(text) - length + flank + 1), PIECE):
        low = max(0, start - flank)
        data = text[low : start + PIECE + length]
        if len(data) < length:
            break
        values, up, down = _powers()
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_mixed(data) if unit.words else values[data]) * up[: len(data)], out=sums[1:])
        cores = _mixed((sums[core:] - sums[:-core]) * down[: len(data) + 1 - core])
        least = _slide(cores, flank + 1, np.minimum)
        # A core is an anchor if it is the least of any string that holds it.
        padding = np.zeros(flank, np.uint64)
        at = np.flatnonzero(_slide(np.concatenate([padding, least, padding]), flank + 1, np.maximum) == cores)
        at = at[(at >= start - low) & (at < start - low + PIECE)]
        left = np.maximum(at - flank, 0)
        right = np.minimum(at + length, len(data))
        context = _mixed((sums[right] - sums[left]) * down[left] + (at - left).astype(np.uint64))
        found.append((at + low, cores[at], context))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def shared_strings(flanks: list[tuple[int, bytes, bytes]], unit: Unit = BYTES) -> list[tuple[int, int] | None]:
    """For contexts given as (anchor, left flank, right flank): how many symbols
    left and right of the core belong to strings of the unit's length that another
    of the contexts also has; None if there is no such string.

    Sorts the contexts' suffixes, takes their Burrows-Wheeler transform and finds
    the common prefix lengths below the threshold in increasing order."""
    width, gap = unit.width, bytes(unit.width)
    size = np.array([(len(a) + len(b)) // width + 2 for _, a, b in flanks])
    ends = np.cumsum(size)
    n = int(ends[-1])
    core = ends - size + [len(a) // width for _, a, _ in flanks]
    text = np.frombuffer(b"".join(a + gap + b + gap for _, a, b in flanks), f"<u{width}")
    text = np.unique(text, return_inverse=True)[1].astype(np.int64)
    letters = int(text.max()) + 1
    text[core] = letters + np.unique([a for a, _, _ in flanks], return_inverse=True)[1]
    text[ends - 1] = letters + len(flanks) + np.arange(len(flanks))  # every end is a symbol of its own

    order = np.argsort(text, kind="stable")
    rank = _ranks(text[order], order)
    have = 1
    while have <= unit.flank and rank[order[-1]] < n - 1:
        key = rank * (n + 1)
        key[: n - have] += rank[have:] + 1
        order = np.argsort(key, kind="stable")
        rank = _ranks(key[order], order)
        have *= 2

    # Row t of the sorted suffixes follows row t - 1. If both begin with the same
    # symbol, cutting it off leads to the rows before[t - 1] and before[t], and the
    # pair is told apart one step after something between those two was.
    transform = text[order - 1]
    before = np.argsort(transform, kind="stable")
    first = text[order]
    apart = np.empty(n, bool)
    apart[0], apart[1:] = True, first[1:] != first[:-1]
    together = np.flatnonzero(~apart)
    upper, lower = before[together - 1], before[together]
    for _ in range(unit.flank):
        if not len(together):
            break
        seen = np.cumsum(apart, dtype=np.int32)
        split = seen[lower] > seen[upper]
        if not split.any():
            break
        apart[together[split]] = True
        together, upper, lower = together[~split], upper[~split], lower[~split]

    starts = np.unique(np.concatenate([order[together], order[together - 1]]))
    owner = np.searchsorted(ends, starts, side="right")
    reach = core[owner] - starts
    left, right = np.full(len(flanks), -1), np.full(len(flanks), -1)
    np.maximum.at(left, owner, reach)
    np.maximum.at(right, owner, unit.flank - reach)
    return [(a, b) if a >= 0 else None for a, b in zip(left.tolist(), right.tolist())]


def _ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
    return rank


def _anchor_rows(batches: Iterator[pa.RecordBatch], unit: Unit) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=2 << 20):
        rows = []
        for key, text in zip(batch.column("key").to_numpy(), symbols(batch.column("text"), unit)):
            at, anchor, context = anchors(text, unit)
            rows.append((np.full(len(at), key), at.astype(np.int32), anchor, context))
        key, at, anchor, context = (np.concatenate(x) for x in zip(*rows))
        _, first, which, here = np.unique(context, return_index=True, return_inverse=True, return_counts=True)
        # Only the first of equal contexts speaks for the anchor; the others are
        # known to be repeated and go anywhere.
        later = first[which] != np.arange(len(at))
        anchor[later] = _mixed(context[later] + (key[later] ^ at[later]).view(np.uint64))
        columns = (key, at, anchor.view(np.int64), context.view(np.int64), here[which].astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "at", "anchor", "context", "here"])


def _flank_rows(batches: Iterator[pa.RecordBatch], unit: Unit) -> Iterator[pa.RecordBatch]:
    names = ["key", "text", "ends"]
    texts = (pa.RecordBatch.from_arrays([b.column("key"), b.column("row").field("text"), b.column("ends")], names) for b in batches)
    for batch in slices(texts, most=2 << 20):
        out = []
        for key, text, ends in zip(batch.column("key").to_pylist(), symbols(batch.column("text"), unit), batch.column("ends").to_pylist()):
            for e in ends:
                at = e["at"]
                left, right = text[max(0, at - unit.flank) : at], text[at + unit.core : at + unit.length]
                out.append((key, at, e["anchor"], left.tobytes(), right.tobytes()))
        types = (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], ["key", "at", "anchor", "left", "right"])


def windows(flanks: DataFrame, unit: Unit) -> DataFrame:
    """The windows of each context: ``middle``, what the window has to its left and
    right, ``depth`` (the width of its range), and ``before`` and ``after``, the
    symbols of the middle on either side of the core. ``window`` names equal ones."""
    before, after = (F.floor(F.length(side) / unit.width).cast("int") for side in ("left", "right"))
    ranges = F.array(*(F.struct(F.lit(a).alias("low"), F.lit(b).alias("high")) for a, b in reach_ranges(unit.flank)))
    rows = flanks.select("*", before.alias("has_left"), after.alias("has_right"), F.explode(ranges).alias("range"))
    # Near the end of a text some strings are missing; a window has at least one.
    rows = rows.select("*", "range.low", (unit.flank - F.col("range.high")).alias("after"))
    rows = rows.where(F.least("has_left", "range.high") >= F.greatest("low", unit.flank - F.col("has_right")))

    def part(side: str, start: str, end: str) -> Column:
        return F.expr(f"substring({side}, ({start}) * {unit.width} + 1, (({end}) - ({start})) * {unit.width})")

    middle = F.xxhash64("anchor", "low", part("left", "has_left - low", "has_left"), part("right", "0", "after"))
    parts = rows.select(
        "key",
        "at",
        F.col("low").alias("before"),
        "after",
        (F.col("range.high") - F.col("low")).alias("depth"),
        middle.alias("middle"),
        part("left", "greatest(has_left - range.high, 0)", "has_left - low").alias("left"),
        part("right", "after", f"least(has_right, {unit.flank} - low)").alias("right"),
    )
    return parts.withColumn("window", F.xxhash64("middle", "left", "right"))


def _shared_rows(batches: Iterator[pa.RecordBatch], unit: Unit) -> Iterator[pa.RecordBatch]:
    """Different windows with their number ``n``, sorted by depth and middle. Gives
    how far repeated strings reach to the left and right of a window's middle."""

    def rows_of(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[], [], []], types)], ["window", "back", "ahead"])

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        depth = rows[0][0]
        found = shared_strings([row[1:4] for row in rows], Unit(unit.core + depth, unit.core, unit.words))
        found = [(len(left) // unit.width, len(right) // unit.width) if n > 1 else f for (_, _, left, right, n, _), f in zip(rows, found)]
        return rows_of([(row[-1], *f) for row, f in zip(rows, found) if f])

    waiting: list[tuple] = []  # whole groups of one depth
    alone: list[tuple[int, int, int]] = []  # windows that are equal wherever their middle occurs
    group: list[tuple] = []
    for row in chain(_window_rows(batches), [None]):
        if group and (row is None or row[:2] != group[0][:2]):
            if len(group) == 1:
                _, _, left, right, n, window = group[0]
                if n > 1:
                    alone.append((window, len(left) // unit.width, len(right) // unit.width))
                if len(alone) == 1 << 16:
                    yield rows_of(alone)
                    alone = []
            else:
                if waiting and (waiting[0][0] != group[0][0] or len(waiting) * (2 * group[0][0] + 2) >= SHARD_SYMBOLS):
                    yield settle(waiting)
                    waiting = []
                waiting += group
            group = []
        group.append(row)
    yield rows_of(alone)
    if waiting:
        yield settle(waiting)


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("depth", "middle", "left", "right", "n", "window")))


def _cut(batches: Iterator[pa.RecordBatch], unit: Unit) -> Iterator[pa.RecordBatch]:
    """Join the repeated spans of each text and cut them out. Words go with the
    space that follows them."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        kept, removed = [], []
        texts = batch.column("row").field("text").cast(pa.binary())
        for text, spans in zip(texts, batch.column("spans").to_pylist()):
            text, runs = text.as_py() or b"", []
            places = range(len(text) + 1)
            if unit.words and spans:
                places = [*(m.start() for m in _WORD.finditer(text)), len(text)]
            for start, end in sorted((max(0, s["start"]), min(len(places) - 1, s["end"])) for s in spans or ()):
                if runs and places[start] <= runs[-1][1]:
                    runs[-1][1] = max(places[end], runs[-1][1])
                else:
                    runs.append([places[start], places[end]])
            edges = [0, *(e for run in runs for e in run), len(text)]
            kept.append(pa.array([text[a:b] for a, b in zip(edges[::2], edges[1::2])], pa.binary()))
            removed.append([{"start": a, "end": b} for a, b in runs])
        pieces = pa.ListArray.from_arrays(np.cumsum([0, *map(len, kept)], dtype=np.int32), pa.concat_arrays(kept))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pieces, pa.array(removed, pa.list_(span))], ["row", "kept", "removed"])


def remove_repeats(docs: DataFrame, unit: Unit = BYTES) -> DataFrame:
    """Cut every byte, or word, that belongs to a string of the unit's length which
    also starts anywhere else, in the same or another row.

    Returns one row per row of ``docs``: ``row`` (its columns as a struct),
    ``kept`` (the pieces of UTF-8 bytes that remain) and ``removed`` (the byte
    ranges cut, maximal and in order). Strings are judged on the input and never
    span rows. Null and short texts stay as they are, null as no bytes. Rows that
    are equal in ``doc_id`` and text count as separate rows."""
    whole = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    found = map_arrow(docs.select(F.xxhash64("doc_id", "text").alias("key"), "text"), lambda b: _anchor_rows(b, unit), "key long, at int, anchor long, context long, here int")
    same_anchor = Window.partitionBy("anchor")
    same_context = Window.partitionBy("anchor", "context")
    met = (
        found.repartition("anchor")
        .withColumn("nth", F.row_number().over(same_context.orderBy("key", "at")))
        .withColumn("copies", F.sum("here").over(same_context))
        .withColumn("crowd", F.sum((F.col("nth") == 1).cast("int")).over(same_anchor))
        .where("copies > 1 or crowd > 1")
    )
    met = saved(met.select("key", "at", "anchor", "nth", "copies", "crowd"), "shared-anchors")
    copied = met.where("copies > 1").select("key", (F.col("at") - unit.flank).alias("start"), (F.col("at") + unit.length).alias("end"))

    passage_ends = met.where("crowd > 1 and nth = 1").groupBy("key").agg(F.collect_list(F.struct("at", "anchor")).alias("ends"))
    flanks = map_arrow(
        whole.join(passage_ends, "key").select("key", "row", "ends"),
        lambda b: _flank_rows(b, unit),
        "key long, at int, anchor long, left binary, right binary",
    )
    # Flanks are not saved, and take whole rows: so all joins by key share one exchange of the texts.
    parts = windows(flanks, unit)
    different = parts.groupBy("depth", "middle", "window", "left", "right").agg(F.count("*").alias("n"))
    # Sorting suffixes takes long for few bytes, so these partitions are not merged by size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    different = different.repartition(tasks, "middle").sortWithinPartitions("depth", "middle")
    settled = map_arrow(different, lambda b: _shared_rows(b, unit), "window long, back int, ahead int")
    start = F.col("at") - F.col("before") - F.col("back")
    end = F.col("at") + unit.core + F.col("after") + F.col("ahead")
    shared = parts.join(settled, "window").select("key", start.alias("start"), end.alias("end"))

    spans = copied.union(shared).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = whole.join(spans, "key", "left").select("key", "row", "spans")
    span = StructType.fromDDL("start int, end int")
    return map_arrow(joined, lambda b: _cut(b, unit), with_columns([joined.schema["row"]], kept=ArrayType(BinaryType()), removed=ArrayType(span)))


def without_repeats(docs: DataFrame, unit: Unit = BYTES) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``.

    A character that a cut leaves incomplete goes with it. Texts of which nothing
    is left become empty; no row is dropped. A null text stays null."""
    cut = remove_repeats(docs, unit)
    # Bytes 80 to BF continue a character: those that begin a piece, and a first
    # byte at its end that misses some of them, are what a cut leaves.
    whole = F.transform("kept", lambda piece: F.regexp_replace(F.decode(piece, "ISO-8859-1"), _BROKEN, ""))
    text = F.decode(F.encode(F.array_join(whole, ""), "ISO-8859-1"), "UTF-8")
    text = F.when(F.size("removed") == 0, F.col("row.text")).otherwise(text)
    return cut.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 400-byte strings leaves of every document."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select(
        "row.doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2(F.concat_ws("", F.transform("kept", lambda piece: piece.cast("string"))), 256).alias("kept_sha256"),
    )
