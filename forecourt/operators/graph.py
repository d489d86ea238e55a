"""Connected components by alternating star contraction.

Every round has two steps. The large-star step links each node's larger
neighbours to its smallest neighbour, the small-star step its smaller ones.
Both keep what is connected, and the links end as one star per component whose
centre is the smallest node. The number of rounds grows with the logarithm of
the longest chain of links, so there is no limit on chains.

No step gathers a node's neighbours: the smallest neighbour is an aggregate
that combines on the map side, and the join that hands it back has a shuffle
on both sides, so adaptive execution splits nodes with very many links. Each
step is checkpointed to the shared folder, which bounds the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.session import reliable_checkpoint


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Replace links (u, v) by links from v to u's smallest neighbour or u itself.

    ``larger`` looks at both directions and moves only neighbours above u;
    otherwise u's neighbours are those below it, and u itself is moved too.
    """
    if larger:
        links = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = reliable_checkpoint(links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")))
    moved = links.where("v > u") if larger else links
    moved = moved.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        moved = moved.unionByName(smallest.select("u", F.col("m").alias("v")))
    return reliable_checkpoint(moved.where("u > v").distinct())


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every linked node: (``node``, ``component``), the component's smallest node.

    ``links`` holds one row per link between columns ``a`` and ``b``, in any
    direction, repeats allowed. Links with a NULL end, and of a node with
    itself, are ignored; nodes without other links are not returned.
    """
    ordered = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"),
                           (F.col(a).isNotNull() & F.col(b).isNotNull()).alias("whole"))
    stars = reliable_checkpoint(ordered.where("whole and u > v").select("u", "v").distinct())
    state = None
    while True:
        seen = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"), F.sum(F.crc32(F.concat_ws(" ", "u", "v")))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        stars = _to_smallest(_to_smallest(stars, larger=True), larger=False)
    centres = stars.select(F.col("v").alias("node")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        centres.withColumn("component", F.col("node")))


def connected_components(nodes: DataFrame, node: str, memberships: DataFrame, key: str) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` holds the node ids (column ``node``); ``memberships`` holds
    (``node``, ``key``) pairs, one per attribute value a node carries. Nodes
    that share a value are linked, each to the smallest of them: a value on a
    large share of the nodes costs one link per node. Returns
    (node, component).
    """
    m = reliable_checkpoint(memberships.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct())
    first = reliable_checkpoint(m.groupBy("k").agg(F.min("n").alias("first")))
    found = link_components(m.join(first, "k"), "n", "first")
    ids = nodes.select(F.col(node).alias("node")).distinct()
    return ids.join(found, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
