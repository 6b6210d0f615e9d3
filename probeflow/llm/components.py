"""Connected components of a link table, without gathering links anywhere.

Alternating large-star and small-star steps (distributed union-find): in each
round every node passes its smallest neighbour on to its other neighbours, so
each component collapses into a star around its smallest id in a number of
rounds that grows with the logarithm of its size. Every step is an aggregation
with map-side combining and an equi-join, which adaptive execution can split
when one node has a large share of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.sources.shared import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id of its component.

    ``links`` has two id columns, in any order of ids, repeated or not; links
    with a null end or from an id to itself are ignored. Returns ``id`` and
    ``component_id``, one row per id that has a link and is not itself the
    smallest of its component.
    """
    one, other = (F.col(f"`{name}`") for name in links.columns[:2])
    edges = stage_table(
        links.where(one != other).select(F.greatest(one, other).alias("id"), F.least(one, other).alias("component_id")).distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "component_id").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges
        before = state
        edges = stage_table(_small_star(_large_star(edges)), "links")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    sides = edges.select(F.col("id").alias("node"), F.col("component_id").alias("other")).union(
        edges.select(F.col("component_id").alias("node"), F.col("id").alias("other"))
    )
    smallest = sides.groupBy("node").agg(F.min("other").alias("least"))
    return (
        sides.join(smallest, "node")
        .where("other > node")
        .select(F.col("other").alias("id"), F.least("node", "least").alias("component_id"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("id").agg(F.min("component_id").alias("least"))
    moved = edges.join(smallest, "id").where("component_id > least").select(F.col("component_id").alias("id"), F.col("least").alias("component_id"))
    return moved.union(smallest.select("id", F.col("least").alias("component_id"))).distinct()
