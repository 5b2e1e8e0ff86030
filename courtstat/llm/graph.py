"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstat.sources.tables import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of the links (src, dst) can reach, itself included.

    Alternates two steps until nothing changes. Each node first passes its smallest
    neighbour to its larger neighbours, then to its smaller ones, so that paths halve
    and end as stars around their smallest node. Every round is checkpointed.
    """
    now = checkpointed(_downward(edges))
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = now.groupBy("src").agg(F.min("dst").alias("least"))
        larger = (
            both.join(least, "src", "left")
            .where("dst > src")
            .select(F.col("dst").alias("src"), F.coalesce("least", "src").alias("dst"))
            .distinct()
        )
        least = larger.groupBy("src").agg(F.min("dst").alias("least"))
        smaller = larger.join(least, "src").where("dst != least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        stars = least.select("src", F.col("least").alias("dst"))
        now = checkpointed(_downward(smaller.unionByName(stars)))
    return now.select(F.col("src").alias("node"), F.col("dst").alias("root")).unionByName(
        now.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct()
    )


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
