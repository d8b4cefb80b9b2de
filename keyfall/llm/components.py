"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfall.llm.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (columns ``a``, ``b``) the smallest node it can reach.

    Returns ``node`` and ``component`` for every node that has a link to
    another one.  Rounds of two steps pull each node's neighbours towards its
    smallest neighbour until every component is a star around its smallest
    node; the number of rounds grows with the logarithm of the component size.
    Only the smallest neighbour of a node is ever gathered, never the list of
    its neighbours, so a node with very many links takes no more memory.
    """
    edges = staged(_downwards(links), "links")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        if not now[0]:
            break
        both = edges.union(edges.select("b", "a"))
        edges = staged(_towards_smallest(both, F.col("b") > F.col("a")), "links")
        edges = staged(_towards_smallest(edges, None), "links")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.union(centres)


def _downwards(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node, without links of a node to itself."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _towards_smallest(edges: DataFrame, only) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the smallest of them all; ``only`` picks the neighbours to move."""
    smallest = staged(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "smallest")
    moved = edges.where(only) if only is not None else edges
    moved = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if only is None:
        moved = moved.union(smallest.select("a", F.col("m").alias("b")))
    return _downwards(moved)


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
