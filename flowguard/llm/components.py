"""Connected components of a graph that may be larger than any one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.llm.common import write_scratch


def _to_smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """One star operation: link neighbours of each node to the smallest among them and itself.

    ``smaller_only`` looks at the neighbours below the node and moves the node along; otherwise the
    neighbours above it move. The minima are written before they are joined back: both sides of the
    join are then dealt out afresh, and Spark can split a node with very many neighbours."""
    pairs = edges if smaller_only else edges.unionAll(edges.select("b", "a")).toDF("a", "b")
    low = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    low = write_scratch(low, "lows")
    moved = pairs.join(low, "a").select("a", "b", "low")
    if smaller_only:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(low.toDF("a", "b"))
    else:
        out = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return out.filter("a <> b").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node with an edge.

    ``edges`` has two columns of longs. Alternating star operations shrink every component to one
    star in a number of rounds that grows with the logarithm of its size; each round is written to
    the shared folder, so that a lost executor costs one round at most."""
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    state, seen = write_scratch(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct(), "links"), None
    while True:
        sign = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sign == seen:
            return state.toDF("node", "component").unionAll(state.select("b", "b").distinct())
        seen = sign
        state = write_scratch(_to_smallest(_to_smallest(state, False), True), "links")
