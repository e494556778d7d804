"""Connected components of a graph given as a table of links.

Star contraction: each round pulls neighbours towards the smallest node nearby, so chains
shrink exponentially while the number of links never grows. Every round is checkpointed to
the shared folder; rounds end when nothing moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.session import shared_folder


def _state(links: DataFrame) -> tuple:
    """Row count and checksum, equal for two sets of distinct links that are equal."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _pull_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _pull_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    smaller = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), "least")
    return smaller.unionByName(least).select("a", F.col("least").alias("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(a, b) rows giving each linked node the smallest node of its component.

    ``links`` holds pairs of whole numbers in columns ``a`` and ``b``. The smallest nodes
    themselves and nodes without links are not listed.
    """
    shared_folder(links.sparkSession)  # make sure checkpoints have a home
    greater, lesser = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.where("a <> b").select(greater, lesser).distinct().checkpoint()
    before = _state(links)
    while before[0]:
        links = _pull_smaller(_pull_larger(links)).checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    return links
