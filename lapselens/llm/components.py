"""Connected components of a graph of links, by alternating stars.

Each round re-hangs every node below the smallest node of its neighbourhood, first for
larger neighbours, then for smaller ones, until only stars around the smallest node of
each component are left. The number of rounds grows with the logarithm of the longest
chain. Minima are aggregated before the shuffle and joined back, so a node with millions
of links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.llm.scratch import Scratch


def connected_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but each component's smallest one.

    ``links`` has two bigint columns ``a`` and ``b``; order, repeats, self-links and rows
    with a null don't matter. ``component`` is the smallest node that can be reached, so
    a node missing from the result is its own component.
    """
    edges = scratch.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links-0"
    )
    seen, turn = _signature(edges), 0
    while seen[0]:
        turn += 1
        after = scratch.store(_small_star(_large_star(edges)), f"links-{turn}")
        scratch.drop(f"links-{turn - 1}")
        now = _signature(after)
        edges = after
        if now == seen:
            break
        seen = now
    return edges.select("node", F.col("low").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours below the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
    hung = both.join(smallest, "node").where("low > node")
    return hung.select(F.col("low").alias("node"), F.col("m").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours below the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("low").alias("m"))
    hung = edges.join(smallest, "node").where("low <> m").select(F.col("low").alias("node"), F.col("m").alias("low"))
    return hung.unionByName(smallest.select("node", F.col("m").alias("low"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, low))")).first())
