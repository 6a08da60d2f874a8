"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.llm.steps import materialise, release_unused


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node around it."""
    both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "near")
    centre = both.groupBy("node").agg(F.least("node", F.min("near")).alias("centre"))
    return (both.where("near > node").join(centre, "node")
            .select(F.col("near").alias("high"), F.col("centre").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    centre = edges.groupBy("high").agg(F.min("low").alias("centre"))
    near = (edges.join(centre, "high").where("low > centre")
            .select(F.col("low").alias("high"), F.col("centre").alias("low")))
    return near.union(centre.select("high", F.col("centre").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has two BIGINT columns, in any direction and with repeats; links
    of a node to itself and links with a null end are ignored. Returns
    ``node, component``, one row per node that is not its own component's
    smallest. Alternating star contractions need a logarithmic number of
    rounds; each is a few aggregations and joins, so no component is ever
    gathered in one task.
    """
    first, second = (F.col(c) for c in links.columns)
    edges = materialise(links.where(first != second)
                        .select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
                        .distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        edges = materialise(_small_star(_large_star(edges)))
        release_unused(edges.sparkSession)
