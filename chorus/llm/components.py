"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.session import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Per ``node`` its smallest ``other``."""
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    centre = _nearest(both).select("node", F.least("node", "least").alias("least"))
    return (both.join(centre, "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    nearest = _nearest(links)
    moved = (links.join(nearest, "node").where("other > least")
             .select(F.col("other").alias("node"), F.col("least").alias("other")))
    return moved.unionByName(nearest.withColumnRenamed("least", "other")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(node, other)`` but the roots themselves.

    The root is the smallest node that can be reached.  Each round both star
    steps shorten the paths; the rounds end when the links no longer change,
    which one row (their number and a checksum) tells.
    """
    links = stored(links.where("node != other").select(F.greatest("node", "other").alias("node"),
                                                       F.least("node", "other").alias("other")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if state == seen:
            return links.withColumnRenamed("other", "root")
        seen = state
        links = stored(_small_star(_large_star(links)))
