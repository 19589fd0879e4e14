"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.llm.staging import staged


def _starred(edges: DataFrame, larger: bool) -> DataFrame:
    """One pass that links neighbours of a node to the smallest among them and
    the node: its larger neighbours, or the node and its smaller ones."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    down = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return down.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of its component for every node that has an edge:
    columns node and component.

    ``edges`` has two columns of one type.  Passes alternate between linking a
    node's larger and its smaller neighbours to the smallest, until nothing
    changes; their number grows with the logarithm of the longest path.  Each
    pass is written once, and only its row count and checksum reach the driver.
    Loops and repeated edges do no harm; nodes must not be null.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    now, seen = staged(now, "links"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        now = staged(_starred(_starred(now, larger=True), larger=False), "links")
