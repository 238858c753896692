"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import stored


def _to_least(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of each node (only the smaller ones, or only the larger) to its least neighbour."""
    pairs = links if smaller_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = pairs.join(least, "a")
    moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if smaller_only:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``) that is not the least of its component.

    Alternates between linking larger and smaller neighbours to the least one, until every node is linked to the
    least node of its component alone. No node's neighbours are gathered in one place, and each
    round is written, so a lost executor costs one round.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = stored(_to_least(_to_least(links, smaller_only=False), smaller_only=True), "links")
