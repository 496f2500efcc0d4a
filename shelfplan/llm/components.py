"""Connected components of a graph of any size, by alternating star contractions.

A *large star* links every larger neighbour of a node to the smallest node around
it; a *small star* does the same with the smaller neighbours.  Alternating them
turns each component into one star around its smallest node, in a number of steps
that grows with the logarithm of the component's size.  A node with very many
neighbours is only ever met in grouped minima, which are combined before the
shuffle, and in joins that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.session import ensure_checkpoint_dir


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node reachable from each node that has a link.

    ``edges`` may hold repeats, both directions, self links and nulls; self links
    and links with a null end are ignored.  Nodes can be of any ordered type.  The
    smallest node of a component, and nodes without links, have no row.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (
        edges.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
        .checkpoint()
    )
    before = _signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        least = both.groupBy("child").agg(F.least("child", F.min("parent")).alias("least"))
        large = (
            both.where(F.col("parent") > F.col("child")).join(least, "child")
            .select(F.col("parent").alias("child"), F.col("least").alias("parent")).distinct()
        )
        least = large.groupBy("child").agg(F.min("parent").alias("least"))
        small = (
            large.join(least, "child").where(F.col("parent") != F.col("least"))
            .select(F.col("parent").alias("child"), F.col("least").alias("parent"))
            .unionByName(least.select("child", F.col("least").alias("parent"))).distinct()
        )
        links = small.checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("child").alias("node"), F.col("parent").alias("component"))
