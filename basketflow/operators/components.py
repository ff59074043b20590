"""Connected components of an undirected graph, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); component is its smallest node.

    Alternates two star contractions (Kiveris et al., "Connected Components in MapReduce and
    Beyond") until nothing changes: every node hands its larger neighbours, then its smaller ones,
    the smallest node it knows.  The number of rounds grows with the logarithm of the longest
    path, so long chains need no cap.  Links to oneself are ignored; those with a null end too.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .where("a is not null and b is not null and node > low").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == seen:
            break
        seen = state
        edges = materialize(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("least_known"))
    return (both.where("low > node").join(smallest, "node")
            .select(F.col("low").alias("node"), F.col("least_known").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("low").alias("least_known"))
    handed = (edges.join(smallest, "node").where("low > least_known")
              .select(F.col("low").alias("node"), F.col("least_known").alias("low")))
    return handed.union(smallest).distinct()
