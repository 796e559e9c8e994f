"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.common import stored


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds undirected links between bigint nodes, in any order and
    with repeats.  Links with a null end and links of a node to itself are
    ignored.  Returns ``node`` and ``component``, one row per node that has a
    link; an empty link table gives no rows.

    Each pass hangs the larger neighbours of every node, then its smaller
    neighbours, on the smallest neighbour (large-star and small-star), until
    the table is a set of stars.  The number of passes grows with the
    logarithm of the longest chain; no pass makes more links than it read.
    """
    edges = stored(
        links.filter((F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    before = _checksum(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        nearest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        large = (
            both.filter(F.col("low") > F.col("node"))
            .join(nearest, "node")
            .select(F.col("low").alias("node"), F.col("least").alias("low"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        joined = large.join(least, "node")
        small = joined.select("node", F.col("least").alias("low")).union(
            joined.filter(F.col("low") != F.col("least")).select(
                F.col("low").alias("node"), F.col("least").alias("low")
            )
        )
        edges = stored(small.distinct(), "links")
        after = _checksum(edges)
        if after == before:
            break
        before = after
    centres = edges.select(F.col("low").alias("node"), "low").distinct()
    return edges.union(centres).select("node", F.col("low").alias("component"))
