"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedlines.session import shared_dir


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Each node's neighbours linked to the smallest of them instead."""
    if larger_only:
        links = links.union(links.select("b", "a"))
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_min"))
    near = links.join(smallest, "a")
    moved = near.select(F.col("b").alias("a"), F.col("_min").alias("b"), F.col("a").alias("_at"))
    if larger_only:
        moved = moved.where("a > _at").drop("_at")
    else:
        moved = moved.drop("_at").union(smallest.select("a", F.col("_min").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (two columns, any names).

    A component is named by its smallest node. Links to oneself and null ends are ignored.
    Nodes are linked to ever smaller neighbours until every component is a star, which takes
    about as many passes as the logarithm of the longest chain. Each pass is checkpointed.
    """
    shared_dir(links.sparkSession)
    one, other = links.columns
    now = links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).where(
        F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col(one) != F.col(other))
    ).distinct().checkpoint()
    before = None
    while True:
        now = _stars(_stars(now, larger_only=True), larger_only=False).checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
