"""Connected components of a graph of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import shared_folder


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows, itself included."""
    both = links.union(links.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Links point from larger to smaller."""
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    others = links.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return others.union(lowest.select("u", F.col("low").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as `node` and `component`.

    `links` has two whole-number columns, in any order and direction; repeated
    links and links of a node with itself do no harm. Nodes that reach no
    smaller one are not listed. Each step is written to the shared checkpoint folder,
    so a lost executor costs one step. The steps end when nothing changes, after
    a number of rounds that grows with the logarithm of the graph's size.
    """
    shared_folder(links.sparkSession)
    u, v = links.columns
    links = links.where(F.col(u) != F.col(v)).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct().checkpoint()
    state = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen
