"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.session import materialize


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    linked = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = smallest.select("a", F.col("root").alias("b"))
    return linked.union(own).where("a > b").distinct()


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """The smallest node reachable (``root``) from each node with an edge.

    ``edges`` has columns ``a`` and ``b`` of any ordered type. Each round links
    the neighbours of every node to the smallest of them and writes the result
    to ``work_dir``; the rounds needed grow with the logarithm of the longest
    chain. Nothing but row counts reaches the driver, and no node's neighbours
    are gathered in one place.
    """
    spark = edges.sparkSession
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct(), f"{work_dir}/round-0")
    number, before = 0, None
    while True:
        # Settled once every node has one edge, and no edge ends at a node that has one.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before, number = state, number + 1
        edges = materialize(_smallest_neighbours(edges), f"{work_dir}/round-{number}")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return spark.read.parquet(f"{work_dir}/round-{number}").select(
        F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
