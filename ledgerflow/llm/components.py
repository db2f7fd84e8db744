"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (two long columns) that is not its own root.

    The root is the smallest node of the component.  Each pass joins every
    node to the smallest of its neighbours, first from the larger neighbours'
    side, then from the smaller ones'; passes repeat until nothing changes,
    which takes about as many passes as the logarithm of the longest chain.
    Self-links and repeated links change nothing; no links give no rows.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter("node > root").distinct()
    edges = stored(edges, "component-links")
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = both.join(smallest, "node").filter("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        smallest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(smallest, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        edges = stored(small.filter("node > root").distinct(), "component-links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges
