"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.support import saved


def connected_components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, links of
    a node to itself and nulls don't matter. Returns ``node``, ``component`` for
    every node that reaches a smaller one; the others are components of their own.
    An empty table gives an empty result.

    Alternates two steps until nothing changes: every node hands the smallest
    node around it to its larger neighbours, then to its smaller ones. Chains
    shorten by a constant factor each time, so few passes are needed. Neighbours
    are aggregated to a minimum before the shuffle and never gathered, so a node
    with very many links is no burden."""
    links = saved(_ordered(links.select("a", "b")), purpose)
    state = _state(links)
    while state[0]:
        both = links.select("a", "b").union(links.select("b", "a"))
        # Larger neighbours of each node are linked to the smallest node around it.
        links = _ordered(_with_smallest(both).where("b > a").select("smallest", "b"))
        # Each node's smaller neighbours, and the node, are linked to the smallest of them.
        down = _with_smallest(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _ordered(down.select("smallest", "b").union(down.select("smallest", "a")))
        links = saved(links, purpose)
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("component"))


def _ordered(links: DataFrame) -> DataFrame:
    a, b = links.columns
    return (
        links.where(f"`{a}` <> `{b}`")
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def _with_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min(F.least("a", "b")).alias("smallest"))
    return links.join(smallest, "a")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
