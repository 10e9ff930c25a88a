"""Exact running counts per key that stay balanced when one key is hot.

A running count numbers the rows of each key 1..N in a total order. The
textbook form, ``row_number() OVER (PARTITION BY key ORDER BY ...)``, sends all
rows of a key to one task, so a key holding a third of the data becomes a third
of the job on one core. Here the order is cut into blocks that are monotone in
the order (for example ``offset div 65536`` within a topic partition):

1. count rows per (key, block) - a partial aggregate, so the shuffle is tiny;
2. prefix-sum those counts per key in block order - a window over the small
   aggregate, giving each block its starting count;
3. number rows within each (key, block) and add the block's start.

Step 3 partitions by (key, block), so a hot key is spread over as many tasks as
it has blocks, and no group is larger than one block. The join in step 3 is
planned by AQE: broadcast when the per-block table proves small at run time,
a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    output: str = "running_count",
    base: DataFrame | None = None,
) -> DataFrame:
    """Add ``output`` = 1-based position of each row among the rows of its key,
    ordered by ``order`` (which must be unique within a key).

    ``blocks`` are expressions over the order columns whose tuple is
    non-decreasing in that order; they bound the size of every group.
    ``base`` (the keys and a ``count`` column) offsets each key's numbers by
    rows counted earlier; it is joined to the small per-block table, so the
    rows themselves are shuffled once.
    """
    keys = list(keys)
    block_names = [f"_blk{i}" for i in range(len(blocks))]
    blocked = df.select("*", *[b.alias(n) for b, n in zip(blocks, block_names)])
    group = keys + block_names

    per_block = blocked.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(*block_names).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = per_block.select(
        *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    if base is not None:
        starts = starts.join(base.select(*keys, F.col("count").alias("_base")), on=keys, how="left").select(
            *group, (F.col("_start") + F.coalesce(F.col("_base"), F.lit(0))).alias("_start")
        )
    # Numbered first, the rows are already sorted for the join.
    within = Window.partitionBy(*group).orderBy(*order)
    numbered = blocked.withColumn("_nth", F.row_number().over(within).cast("bigint"))
    return (
        numbered.join(starts, on=group, how="inner")
        .withColumn(output, F.col("_start") + F.col("_nth"))
        .drop("_start", "_nth", *block_names)
    )


def position_blocks(offset_col: str = "offset", width: int = 65536, prefix: Sequence[str] = ()) -> list[Column]:
    """Blocks for an order of ``(*prefix, offset_col)``: the prefix columns and
    ``offset div width``."""
    return [F.col(c) for c in prefix] + [F.floor(F.col(offset_col) / F.lit(width)).cast("bigint")]
