"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import written


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it is connected to.

    Alternating large-star and small-star steps (Kiveris et al., 2014) turn
    each component into a star around its smallest node in a logarithmic
    number of rounds. Neighbourhoods are only aggregated to their minimum, so
    a node with very many links is never gathered in one task. Returns
    ``node, component``; links to oneself and repeated links change nothing.
    """
    edges = written(_ordered(links), "links")
    state = _state(edges)
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # After the large-star step every link points from a node to a smaller one.
        large = written(_ordered(large), "links")
        centre = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.unionByName(centre.select("a", F.col("m").alias("b")))
        edges = written(_ordered(small), "links")
        state, before = _state(edges), state
        if state == before:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def _ordered(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, each once."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the link set, to see when it stops changing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())
