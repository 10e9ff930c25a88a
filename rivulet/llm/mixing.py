"""Mixing sources to target weights along a training run.

Every source has a weight schedule: points of training progress (0 to 1) with
the weight at that moment, linear in between. The integral of a schedule is the
source's share of the mix. Its documents, in a fixed random order, answer its
demand one after another, again from the start when it asks for more than there
is; inverting the cumulative demand gives each document the moment at which its
words are due. Sorting by that moment gives the training order.

Everything is a DataFrame expression. Documents are laid out in hash blocks per
source; sums per block come first, so no source, however large, is ordered in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.support import saved
from rivulet.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Hash blocks per source; each is ordered by one task.
BLOCKS = 1024
TRIALS = 32


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def integrated(schedule: DataFrame) -> DataFrame:
    """One row per source: ``weight`` (the integral of its schedule) and
    ``segments`` between its points, each with the integral before it.

    ``schedule`` has ``source``, ``progress``, ``weight``. The first and last
    weights also hold before and after their points; a single point is a constant
    weight. Points with a null or negative weight or outside 0 to 1 are ignored."""
    valid = schedule.where("weight >= 0 and progress between 0 and 1")
    points = valid.groupBy("source").agg(F.array_sort(F.collect_set(F.struct("progress", "weight"))).alias("p"))
    ends = F.concat(
        F.array(F.struct(F.lit(0.0).alias("progress"), F.col("p")[0]["weight"].alias("weight"))),
        F.col("p"),
        F.array(F.struct(F.lit(1.0).alias("progress"), F.element_at("p", -1)["weight"].alias("weight"))),
    )
    steps = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.size("p") - 2),
            lambda i: F.struct(
                F.col("p")[i]["progress"].alias("start"),
                (F.col("p")[i + 1]["progress"] - F.col("p")[i]["progress"]).alias("length"),
                F.col("p")[i]["weight"].alias("first"),
                F.col("p")[i + 1]["weight"].alias("last"),
            ),
        ),
        lambda s: s["length"] > 0,
    )
    area = lambda s: s["length"] * (s["first"] + s["last"]) / 2
    total = lambda segments: F.aggregate(segments, F.lit(0.0), lambda t, s: t + area(s))
    fields = ("start", "length", "first", "last")
    before = F.transform(
        "s", lambda s, i: F.struct(*(s[c].alias(c) for c in fields), total(F.slice("s", 1, i)).alias("before"))
    )
    return (
        points.withColumn("p", ends)
        .select("source", steps.alias("s"))
        .select("source", total(F.col("s")).alias("weight"), before.alias("segments"))
    )


def due(segments: Column, demand: Column) -> Column:
    """The progress at which the integral of a schedule reaches ``demand``."""
    s = F.element_at(F.filter(segments, lambda s: s["before"] <= demand), -1)
    rest = demand - s["before"]
    slope = (s["last"] - s["first"]) / s["length"]
    root = F.sqrt(F.greatest(s["first"] * s["first"] + 2 * slope * rest, F.lit(0.0)))
    return F.least(s["start"] + F.when(rest > 0, 2 * rest / (s["first"] + root)).otherwise(0.0), F.lit(1.0))


def targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target``: the share of ``total`` by ``weight``, at most ``most``
    times ``source_size``. What a source cannot take is shared again by weight
    among the others until none is above its limit."""
    limit = F.col("source_size") * most
    unit = 0.0
    while True:
        full = limit <= unit * F.col("weight")
        taken, open_weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total - (taken or 0.0)) / open_weight if open_weight else unit
        if new <= unit:
            return sources.withColumn("target", F.least(limit, unit * F.col("weight")))
        unit = new


def last_pass(blocks: DataFrame) -> DataFrame:
    """Decide which blocks a source gives in its last, partial pass.

    Adds ``passes`` (whole passes before it), ``start`` (words before the block in
    the source), ``last_start`` (in the last pass) and ``last``: true for blocks that
    are taken, false for others. Blocks are gone through in a circle, and each is
    taken if it still fits; of ``TRIALS`` places to begin at, the one that fills the
    pass best counts. What is then missing is less than any block left; the smallest
    of these has null, and the target itself decides in it, document by document."""
    per_source = [F.first(c).alias(c) for c in blocks.columns if c not in ("source", "block", "block_size")]
    listed = F.array_sort(F.collect_list(F.struct("block", "block_size"))).alias("listed")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = blocks.groupBy("source").agg(*per_source, listed).withColumn("passes", passes)
    rest = F.col("target") - F.col("passes") * F.col("source_size")

    def turned(by: Column) -> Column:
        return F.concat(F.slice("listed", by + 1, F.size("listed")), F.slice("listed", F.lit(1), by))

    def filled(by: Column) -> Column:
        fits = lambda used, b: F.when(used + b["block_size"] <= rest, used + b["block_size"]).otherwise(used)
        return F.aggregate(turned(by), F.lit(0).cast("long"), fits)

    trials = F.transform(F.sequence(F.lit(0), F.least(F.size("listed"), F.lit(TRIALS)) - 1), lambda by: F.struct(-filled(by), by.alias("by")))
    sources = sources.withColumn("by", F.array_min(trials)["by"])

    def lay(laid: Column, b: Column) -> Column:
        used = F.when(laid["used"] + b["block_size"] <= rest, laid["used"])
        placed = F.struct(b["block"].alias("block"), b["block_size"].alias("size"), laid["start"].alias("start"), used.alias("last_start"))
        added = F.when(used.isNotNull(), b["block_size"]).otherwise(0)
        return F.struct(
            (laid["start"] + b["block_size"]).alias("start"), (laid["used"] + added).alias("used"), F.array_append(laid["placed"], placed).alias("placed")
        )

    nothing = F.expr("struct(0L AS start, 0L AS used, cast(array() AS array<struct<block: bigint, size: bigint, start: bigint, last_start: bigint>>) AS placed)")
    sources = sources.withColumn("laid", F.aggregate(turned(F.col("by")), nothing, lay))
    left = F.transform(F.filter("laid.placed", lambda b: b["last_start"].isNull()), lambda b: F.struct(b["size"], b["block"].alias("block")))
    placed = sources.withColumn("deciding", F.array_min(left)["block"]).withColumn("b", F.explode("laid.placed"))
    last = F.when(F.col("b.last_start").isNotNull(), True).when(F.col("b.block") != F.col("deciding"), False)
    return placed.select(
        *(c for c in blocks.columns if c not in ("block", "block_size")),
        "b.block", "passes", "b.start", F.coalesce("b.last_start", "laid.used").alias("last_start"), last.alias("last"),
    )


def mix(docs: DataFrame, size: Column, schedule: DataFrame, share: float = 1.5, most: int = 2, seed: int = 7) -> DataFrame:
    """When each document is due.

    Returns one row per row of ``docs``: ``row`` (its columns as a struct, so no
    name can clash), ``size``, ``source_size``, ``target`` and ``due`` (array of
    progress values, one for each time the document is taken; empty if never).
    The mix holds ``share`` times all words; no source gives more than ``most``
    times its own. Documents are taken whole, so a source's words can differ from its
    target, by half a document at most; a source of one document to a block, by half
    of its smallest document left. A null ``source`` is a source; one
    without schedule has weight 0. Order depends on ``doc_id``, size and ``seed``
    alone."""
    order = F.xxhash64("row.doc_id", F.lit(seed))
    sized = docs.select(F.struct("*").alias("row"), size.alias("size")).select(
        "row", "size", F.col("row.source").alias("source"), order.alias("order"), F.pmod(order, F.lit(BLOCKS)).alias("block")
    )
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    blocks = saved(blocks, "mix-blocks")
    sizes = blocks.groupBy("source").agg(F.sum("block_size").alias("source_size"))
    plan = integrated(schedule).withColumnRenamed("source", "scheduled")
    sources = sizes.join(plan, sizes["source"].eqNullSafe(plan["scheduled"]), "left")
    weight = F.coalesce("weight", F.lit(0.0)).alias("weight")
    sources = saved(sources.select("source", "source_size", weight, "segments"), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    aimed = targets(sources, total * share, most).withColumnRenamed("source", "aimed")
    placed = last_pass(blocks.join(aimed, F.col("source").eqNullSafe(F.col("aimed"))))
    placed = placed.drop("aimed").withColumnsRenamed({"source": "in_source", "block": "in_block"})

    within = Window.partitionBy("source", "block").orderBy("order", "row.doc_id", "size")
    within = F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    laid = sized.withColumn("middle", within + F.col("size") / 2)
    laid = laid.join(placed, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("block") == F.col("in_block")))
    # The demand that each taking of the document meets; null where it is not taken.
    earlier = F.transform(
        F.sequence(F.lit(0), F.lit(most - 1)),
        lambda k: F.when(k < F.col("passes"), k * F.col("source_size") + F.col("start") + F.col("middle")),
    )
    final = F.col("passes") * F.col("source_size") + F.col("last_start") + F.col("middle")
    final = F.when((F.col("passes") < most) & F.coalesce("last", final < F.col("target")) & (F.col("target") > 0), final)
    demands = F.array_compact(F.concat(earlier, F.array(final)))
    moments = F.transform(
        demands, lambda m: due(F.col("segments"), F.least(m / F.col("target"), F.lit(1.0)) * F.col("weight"))
    )
    return laid.select("row", "size", "source_size", "target", moments.alias("due"))


def training_order(docs: DataFrame, schedule: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """The rows of ``docs`` in training order, repeated as often as they are taken."""
    mixed = mix(docs, word_count(F.col("text")), schedule, share, most)
    taken = mixed.select("row", F.explode("due").alias("moment"))
    return taken.repartitionByRange("moment", "row.doc_id").sortWithinPartitions("moment", "row.doc_id").select("row.*")


def cyclic_schedule(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A constant schedule that gives the sources, in code point order with null
    last, the ``weights`` in turn. Holds one row per source."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = docs.select("source").distinct().select("source", (rank % len(weights)).alias("turn"))
    return listed.select("source", F.lit(0.0).alias("progress"), F.lit(list(weights))[F.col("turn")].alias("weight"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of one and a half times all words takes,
    listed in training order."""
    docs = read_table(spark, data_dir, "documents")
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    mixed = mix(sizes, F.col("size"), cyclic_schedule(sizes))
    taken = F.size("due") * F.col("size")
    return (
        mixed.select("row.doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), F.array_min("due").alias("first_due"))
        .orderBy(F.col("first_due").asc_nulls_last(), "doc_id")
    )
