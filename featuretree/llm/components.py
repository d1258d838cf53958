"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretree.session import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours, then its smaller ones, to the smallest of them."""
    both = edges.union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    large = (both.where("v > u").join(low, "u")
             .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
    low = large.groupBy("u").agg(F.min("v").alias("m"))
    return (large.join(low, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                      F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u > v").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the two-column ``links``.

    ``root`` is the smallest node reachable.  Rounds end when the links have
    become one star for each component; their number grows with the logarithm
    of the component size.  A hot node only ever meets its links in aggregates
    and in joins that Spark can split.  Loops and repeated links do no harm.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges, before = materialize(edges, "links"), None
    while before != (now := edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()):
        edges, before = materialize(_stars(edges), "links"), now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .union(edges.select("v", "v").distinct()))
